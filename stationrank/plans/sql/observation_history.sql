, counted AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element, landed_at
                                              ORDER BY file_name DESC, line_no DESC) AS pick FROM observations) o
  WHERE pick = 1
), marked AS (
  SELECT *, row_number() OVER w AS n,
         value IS NOT DISTINCT FROM lag(value) OVER w AND q_flag IS NOT DISTINCT FROM lag(q_flag) OVER w AS same
  FROM counted WINDOW w AS (PARTITION BY station_id, obs_date, element ORDER BY landed_at)
)
SELECT station_id, obs_date, element, CAST(row_number() OVER w AS INTEGER) AS version, value, q_flag,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM marked WHERE n = 1 OR NOT same
WINDOW w AS (PARTITION BY station_id, obs_date, element ORDER BY landed_at)
