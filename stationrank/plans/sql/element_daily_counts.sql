SELECT obs_date, element, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(DISTINCT station_id) AS n_stations
FROM observations GROUP BY obs_date, element
