SELECT station_id, name,
       12742.0 * asin(sqrt(least(1.0,
         pow(sin(radians(lat - latitude) / 2), 2)
         + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS distance_km
FROM city_stations
