, flags_3y AS (
  SELECT obs_date, name, CAST(city_median >= baseline_median + 30 AS INTEGER) AS hot
  FROM (SELECT obs_date, name, median(reading) AS city_median
        FROM readings_3y JOIN city_stations USING (station_id) GROUP BY obs_date, name) d
  JOIN baseline_3y USING (obs_date)
), as_of_dates AS (
  SELECT CAST(last_day(m) AS DATE) AS as_of
  FROM generate_series(DATE '2019-12-01', DATE '2021-12-01', INTERVAL 1 MONTH) t(m)
), hist_scores AS (
  SELECT a.as_of, f.name, CAST(SUM(f.hot) AS BIGINT) AS hotness
  FROM as_of_dates a JOIN flags_3y f
    ON f.obs_date BETWEEN CAST(a.as_of - INTERVAL 1 YEAR AS DATE) AND a.as_of
  GROUP BY a.as_of, f.name
)
SELECT as_of, CAST(position AS INTEGER) AS position, name, hotness FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY as_of ORDER BY hotness DESC, name ASC NULLS FIRST) AS position
  FROM hist_scores WHERE hotness IS NOT NULL) t
WHERE position <= 10
