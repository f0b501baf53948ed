, place_daily AS (
  SELECT obs_date, name, lat, lon, median(reading) AS city_median
  FROM readings JOIN city_stations USING (station_id)
  WHERE obs_date BETWEEN CAST(DATE '2021-03-31' - INTERVAL 1 YEAR AS DATE) AND DATE '2021-03-31'
  GROUP BY obs_date, name, lat, lon
), place_scores AS (
  SELECT name, lat, lon, CAST(SUM(CAST(city_median >= baseline_median + 30 AS INTEGER)) AS BIGINT) AS hotness
  FROM place_daily JOIN baseline USING (obs_date) GROUP BY name, lat, lon
)
SELECT name, lat, lon, hotness, percentile,
       CAST(CASE WHEN floor(percentile * 10) = 10 THEN 9 ELSE floor(percentile * 10) END AS INTEGER) AS percentile_id
FROM (SELECT *, PERCENT_RANK() OVER (ORDER BY hotness ASC NULLS LAST) AS percentile FROM place_scores) r
