, validated AS (
  SELECT request_id, requested_at, as_of_date, city_key,
         CASE WHEN city_key IS NULL THEN 'no_city'
              WHEN as_of_date IS NULL THEN 'bad_date'
              WHEN city_key NOT IN (SELECT name FROM cities WHERE name IS NOT NULL) THEN 'unknown_town'
              ELSE 'ok' END AS status
  FROM (SELECT request_id, requested_at,
               CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(as_of, '%Y-%m-%d') AS DATE) END AS as_of_date,
               NULLIF(trim(city), '') AS city_key
        FROM rank_requests) r
)
SELECT city_key, as_of_date, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM validated WHERE status = 'ok' GROUP BY city_key, as_of_date
