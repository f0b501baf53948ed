SELECT station_id, obs_date, value
FROM observations
WHERE element = 'PRCP' AND station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
