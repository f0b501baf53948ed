, flags_3y AS (
  SELECT obs_date, name, CAST(city_median >= baseline_median + 30 AS INTEGER) AS hot
  FROM (SELECT obs_date, name, median(reading) AS city_median
        FROM readings_3y JOIN city_stations USING (station_id) GROUP BY obs_date, name) d
  JOIN baseline_3y USING (obs_date)
), as_of_dates AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2020-01-01', DATE '2021-12-31', INTERVAL 1 DAY) t(d)
), hist_scores AS (
  SELECT a.as_of, f.name, CAST(SUM(f.hot) AS BIGINT) AS hotness
  FROM as_of_dates a JOIN flags_3y f
    ON f.obs_date BETWEEN CAST(a.as_of - INTERVAL 1 YEAR AS DATE) AND a.as_of
  GROUP BY a.as_of, f.name
)
SELECT as_of, name, hotness, percentile,
       CAST(CASE WHEN floor(percentile * 10) = 10 THEN 9 ELSE floor(percentile * 10) END AS INTEGER) AS percentile_id
FROM (SELECT *, PERCENT_RANK() OVER (PARTITION BY as_of ORDER BY hotness ASC NULLS LAST) AS percentile FROM hist_scores) r
