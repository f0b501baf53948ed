, positions AS (
  SELECT station_id, latitude AS la, longitude AS lo FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_name, line_no) AS pick FROM stations_full
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL) s
  WHERE pick = 1
), near AS (
  SELECT a.station_id, b.station_id AS neighbour FROM positions a JOIN positions b ON a.station_id <> b.station_id
   AND 2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(b.la - a.la) / 2), 2)
       + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) <= 50
), station_days AS (
  SELECT station_id, obs_date, median(value) AS v FROM observations
  WHERE element = 'TMAX' AND value <> -9999 GROUP BY station_id, obs_date
)
SELECT s.station_id, s.obs_date, s.v AS station_value, median(o.v) AS neighbour_median,
       count(*) AS n_neighbours, s.v - median(o.v) AS departure
FROM station_days s JOIN near n USING (station_id)
JOIN station_days o ON o.station_id = n.neighbour AND o.obs_date = s.obs_date
GROUP BY s.station_id, s.obs_date, s.v
