SELECT p.station_id, count(DISTINCT (p.name, p.lat, p.lon)) AS n_towns, count(DISTINCT p.name) AS n_names,
       any_value(cs.name) AS chosen_name
FROM pairs p LEFT JOIN city_stations cs ON p.station_id = cs.station_id
GROUP BY p.station_id HAVING count(DISTINCT (p.name, p.lat, p.lon)) >= 2
