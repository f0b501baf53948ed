SELECT name, count(DISTINCT CASE WHEN reading IS NOT NULL THEN obs_date END) AS days,
       count(DISTINCT station_id) AS stations, count(*) AS readings
FROM readings JOIN city_stations USING (station_id)
WHERE obs_date BETWEEN CAST(DATE '2021-03-31' - INTERVAL 1 YEAR AS DATE) AND DATE '2021-03-31'
GROUP BY name
