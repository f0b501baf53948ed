, radius_pairs AS (
  SELECT s.station_id, c.name, c.lat, c.lon,
         12742.0 * asin(sqrt(least(1.0,
           pow(sin(radians(c.lat - s.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - s.longitude) / 2), 2)))) AS distance_km
  FROM stations s JOIN cities c ON s.latitude IS NOT NULL AND s.longitude IS NOT NULL
   AND c.lat IS NOT NULL AND c.lon IS NOT NULL AND abs(s.latitude - c.lat) < 1 AND abs(s.longitude - c.lon) < 2
), radius_mapping AS (
  SELECT station_id, name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
      ORDER BY distance_km, name NULLS FIRST, lat, lon) AS pick
    FROM radius_pairs WHERE distance_km <= 5.0) r
  WHERE pick = 1
)
SELECT coalesce(b.station_id, r.station_id) AS station_id, b.name AS box_name, r.name AS radius_name
FROM (SELECT station_id, name, true AS in_box FROM city_stations) b
FULL OUTER JOIN (SELECT station_id, name, true AS in_radius FROM radius_mapping) r ON b.station_id = r.station_id
WHERE b.in_box IS NULL OR r.in_radius IS NULL OR b.name IS DISTINCT FROM r.name
