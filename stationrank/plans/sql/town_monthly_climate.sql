, daily AS (
  SELECT name, obs_date, element, median(NULLIF(value, -9999)) AS v
  FROM observations JOIN city_stations USING (station_id)
  WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY name, obs_date, element
)
SELECT name, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       avg(v) FILTER (WHERE element = 'TMAX') AS tmax_mean, avg(v) FILTER (WHERE element = 'TMIN') AS tmin_mean,
       sum(v) FILTER (WHERE element = 'PRCP') AS prcp_sum, count(*) FILTER (WHERE element = 'TMIN' AND v < 0) AS frost_days
FROM daily GROUP BY name, month
