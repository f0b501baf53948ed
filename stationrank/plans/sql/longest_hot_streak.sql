, runs AS (
  SELECT name, obs_date, obs_date - CAST(ROW_NUMBER() OVER (PARTITION BY name ORDER BY obs_date) AS INTEGER) AS grp
  FROM hot_days WHERE hot = 1
), run_len AS (
  SELECT name, grp, count(*) AS len, min(obs_date) AS start FROM runs GROUP BY name, grp
), best AS (
  SELECT name, len, start FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY len DESC, start) AS pick FROM run_len) b
  WHERE pick = 1
)
SELECT n.name, CAST(coalesce(b.len, 0) AS INTEGER) AS longest, b.start AS streak_start
FROM (SELECT DISTINCT name FROM hot_days) n LEFT JOIN best b ON n.name IS NOT DISTINCT FROM b.name
