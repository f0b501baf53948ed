SELECT name, count(DISTINCT (lat, lon)) AS n_towns, count(*) AS n_rows
FROM cities WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT (lat, lon)) >= 2
