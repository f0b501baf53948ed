, names AS (
  SELECT name, count(*) AS towns, replace(replace(replace(replace(lower(trim(name)), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss') AS plain
  FROM cities WHERE name IS NOT NULL GROUP BY name
), asked AS (
  SELECT trim(city) AS city_key, count(*) AS n_requests FROM rank_requests
  WHERE trim(city) <> '' AND trim(city) NOT IN (SELECT name FROM names)
    AND regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(as_of, '%Y-%m-%d') IS NOT NULL
  GROUP BY trim(city)
), near AS (
  SELECT city_key, name, towns,
         levenshtein(replace(replace(replace(replace(lower(city_key), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), plain) AS distance
  FROM asked, names
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY distance, towns DESC, name) AS pick FROM near) n
  WHERE pick = 1 AND distance <= 2
)
SELECT a.city_key, b.name AS suggestion, CAST(b.distance AS INTEGER) AS distance, a.n_requests
FROM asked a LEFT JOIN best b USING (city_key)
