, flags_3y AS (
  SELECT obs_date, name, CAST(city_median >= baseline_median + 30 AS INTEGER) AS hot
  FROM (SELECT obs_date, name, median(reading) AS city_median
        FROM readings_3y JOIN city_stations USING (station_id) GROUP BY obs_date, name) d
  JOIN baseline_3y USING (obs_date)
), asked AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(as_of, '%Y-%m-%d') AS DATE) END AS as_of_date,
         NULLIF(trim(city), '') AS city_key
  FROM rank_requests
), as_of_dates AS (
  SELECT DISTINCT as_of_date AS as_of FROM asked WHERE as_of_date IS NOT NULL
), hist_scores AS (
  SELECT a.as_of, f.name, CAST(SUM(f.hot) AS BIGINT) AS hotness
  FROM as_of_dates a JOIN flags_3y f
    ON f.obs_date BETWEEN CAST(a.as_of - INTERVAL 1 YEAR AS DATE) AND a.as_of
  GROUP BY a.as_of, f.name
), hist AS (
  SELECT as_of, name, hotness, percentile,
         CAST(CASE WHEN floor(percentile * 10) = 10 THEN 9 ELSE floor(percentile * 10) END AS INTEGER) AS percentile_id
  FROM (SELECT *, PERCENT_RANK() OVER (PARTITION BY as_of ORDER BY hotness ASC NULLS LAST) AS percentile FROM hist_scores) r
)
SELECT q.request_id, q.as_of_date, h.as_of IS NOT NULL AS found, h.hotness, h.percentile, h.percentile_id
FROM asked q LEFT JOIN hist h ON q.as_of_date = h.as_of AND q.city_key = h.name
