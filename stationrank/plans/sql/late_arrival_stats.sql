SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS n_lines,
       count(*) FILTER (WHERE date_diff('day', obs_date, CAST(landed_at AS DATE)) > 2) AS n_late,
       CAST(max(date_diff('day', obs_date, CAST(landed_at AS DATE))) AS INTEGER) AS max_lag,
       median(CAST(date_diff('day', obs_date, CAST(landed_at AS DATE)) AS DOUBLE)) AS median_lag
FROM observations GROUP BY CAST(landed_at AS DATE)
