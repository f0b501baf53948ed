SELECT station_id, obs_date, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM observations WHERE element = 'TMAX'
GROUP BY station_id, obs_date HAVING count(*) >= 2
