SELECT obs_date, name, avg(reading) AS city_mean
FROM readings_3y JOIN city_stations USING (station_id) GROUP BY obs_date, name
