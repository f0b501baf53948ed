SELECT station_id, latitude, longitude FROM stations_full WHERE state = 'TX' UNION ALL SELECT station_id, latitude, longitude FROM stations_full WHERE state = 'TX'
