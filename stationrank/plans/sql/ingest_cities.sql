SELECT name, lat, lon FROM cities
