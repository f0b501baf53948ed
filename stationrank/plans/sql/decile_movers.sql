, flags_3y AS (
  SELECT obs_date, name, CAST(city_median >= baseline_median + 30 AS INTEGER) AS hot
  FROM (SELECT obs_date, name, median(reading) AS city_median
        FROM readings_3y JOIN city_stations USING (station_id) GROUP BY obs_date, name) d
  JOIN baseline_3y USING (obs_date)
), as_of_dates AS (
  SELECT * FROM (VALUES (DATE '2020-12-31'), (DATE '2021-03-31')) v(as_of)
), hist_scores AS (
  SELECT a.as_of, f.name, CAST(SUM(f.hot) AS BIGINT) AS hotness
  FROM as_of_dates a JOIN flags_3y f
    ON f.obs_date BETWEEN CAST(a.as_of - INTERVAL 1 YEAR AS DATE) AND a.as_of
  GROUP BY a.as_of, f.name
), hist AS (
  SELECT as_of, name,
         CAST(CASE WHEN floor(p * 10) = 10 THEN 9 ELSE floor(p * 10) END AS INTEGER) AS percentile_id
  FROM (SELECT *, PERCENT_RANK() OVER (PARTITION BY as_of ORDER BY hotness ASC NULLS LAST) AS p FROM hist_scores) r
)
SELECT t.name, f.percentile_id AS from_id, t.percentile_id AS to_id, t.percentile_id - f.percentile_id AS change
FROM hist f JOIN hist t ON f.name IS NOT DISTINCT FROM t.name
WHERE f.as_of = DATE '2020-12-31' AND t.as_of = DATE '2021-03-31' AND f.percentile_id <> t.percentile_id
