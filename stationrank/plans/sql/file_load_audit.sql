, copies AS (
  SELECT file_name, line_no, count(*) AS n_copies FROM observation_lines GROUP BY file_name, line_no
)
SELECT r.file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_loaded,
       count(*) FILTER (WHERE reason = 'too_many_fields') AS n_too_many,
       count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date,
       count(*) FILTER (WHERE n_copies > 1) AS n_recorded_twice,
       min(CASE WHEN reason IS NULL THEN obs_date END) AS min_date,
       max(CASE WHEN reason IS NULL THEN obs_date END) AS max_date
FROM obs_reasoned r JOIN copies c ON r.file_name = c.file_name AND r.line_no = c.line_no
GROUP BY r.file_name
