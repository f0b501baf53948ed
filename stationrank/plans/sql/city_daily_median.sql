SELECT obs_date, name, median(reading) AS city_median, count(reading) AS n_readings
FROM readings_3y JOIN city_stations USING (station_id) GROUP BY obs_date, name
