SELECT station_id, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = o.station_id)
GROUP BY station_id
