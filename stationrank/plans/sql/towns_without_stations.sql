SELECT DISTINCT name, lat, lon FROM cities c
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.name IS NOT DISTINCT FROM c.name AND p.lat = c.lat AND p.lon = c.lon)
