SELECT station_id, year, count(DISTINCT CASE WHEN value IS NOT NULL THEN obs_date END) AS days,
       count(*) AS rows,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN obs_date END)
         / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE) AS share
FROM observations WHERE element = 'TMAX' GROUP BY station_id, year
