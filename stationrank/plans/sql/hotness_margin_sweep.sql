, margins AS (SELECT unnest([0, 10, 20, 30, 40, 50]) AS margin
), sweep AS (
  SELECT margin, name, CAST(SUM(CAST(city_median >= baseline_median + margin AS INTEGER)) AS BIGINT) AS hotness
  FROM city_daily JOIN baseline USING (obs_date) CROSS JOIN margins GROUP BY margin, name
)
SELECT CAST(margin AS INTEGER) AS margin, name, hotness,
       CAST(CASE WHEN floor(p * 10) = 10 THEN 9 ELSE floor(p * 10) END AS INTEGER) AS percentile_id
FROM (SELECT *, PERCENT_RANK() OVER (PARTITION BY margin ORDER BY hotness ASC NULLS LAST) AS p FROM sweep) r
