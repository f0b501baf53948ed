, listed AS (
  SELECT loc_id, name, typ, "of" AS parent FROM (
    SELECT *, row_number() OVER (PARTITION BY loc_id ORDER BY file_name, line_no) AS pick FROM places WHERE loc_id IS NOT NULL) p
  WHERE pick = 1
)
SELECT l.loc_id, f.state_id, f.state_name, f.steps FROM listed l LEFT JOIN (
  WITH RECURSIVE below AS (
    SELECT loc_id, loc_id AS state_id, name AS state_name, 0 AS steps FROM listed WHERE typ = 'Bundesland'
    UNION ALL
    SELECT c.loc_id, b.state_id, b.state_name, b.steps + 1 FROM below b JOIN listed c ON c.parent = b.loc_id
    WHERE c.typ IS DISTINCT FROM 'Bundesland'
  ) SELECT * FROM below
) f ON l.loc_id = f.loc_id
