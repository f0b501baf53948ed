SELECT * FROM city_stations
