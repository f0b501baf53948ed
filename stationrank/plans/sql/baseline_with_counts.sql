SELECT obs_date, median(reading) AS baseline_median, count(reading) AS n_readings,
       count(DISTINCT CASE WHEN reading IS NOT NULL THEN station_id END) AS n_stations,
       count(*) FILTER (WHERE reading IS NULL) AS n_null
FROM readings_3y GROUP BY obs_date
