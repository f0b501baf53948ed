SELECT file_name, line_no, station_id, obs_date, value, q_flag,
       CASE WHEN value = -9999 THEN 'missing_marker' ELSE 'quality_flag' END AS reason
FROM observations WHERE element = 'TMAX' AND (q_flag IS NOT NULL OR value = -9999)
