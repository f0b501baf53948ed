SELECT obs_date, median(value) AS baseline_median
FROM observations o
WHERE element = 'TMAX' AND starts_with(station_id, 'GM')
  AND station_id IN (SELECT station_id FROM stations
                     WHERE latitude BETWEEN 47.3 AND 55.0 AND longitude BETWEEN 5.9 AND 15.0)
GROUP BY obs_date
