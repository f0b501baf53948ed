SELECT * FROM stations_full
