SELECT DISTINCT station_id FROM stations s
WHERE latitude BETWEEN 47.3 AND 55.0 AND longitude BETWEEN 5.9 AND 15.0
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.station_id = s.station_id)
