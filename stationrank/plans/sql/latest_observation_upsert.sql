SELECT station_id, obs_date, element, value, q_flag, landed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, obs_date, element
                               ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS pick
  FROM observations) o
WHERE pick = 1
