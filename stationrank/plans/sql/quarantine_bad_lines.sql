SELECT DISTINCT * FROM (
  SELECT 'place' AS source, file_name, line_no, 'too_many_fields' AS reason, line
  FROM place_lines WHERE line_no <> 0 AND len(string_split(line, chr(9))) > 12
  UNION ALL
  SELECT 'station', file_name, line_no, 'blank', line FROM station_lines WHERE trim(line) = ''
  UNION ALL
  SELECT 'observation', file_name, line_no, reason, line FROM obs_reasoned WHERE reason IS NOT NULL
) q
