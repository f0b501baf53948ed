-- Reference definitions (DuckDB dialect) of the parsed inputs, used by tests to
-- check the Spark jobs.  Tables: place_lines, station_lines, observation_lines,
-- rank_requests.  Every reference query appends its own steps to these.
WITH obs_landed AS (
  SELECT DISTINCT file_name, line_no, landed_at, line FROM observation_lines
), obs_split AS (
  SELECT file_name, line_no, landed_at, line, string_split(line, ',') AS f FROM obs_landed
), obs_fields AS (
  SELECT file_name, line_no, landed_at, line, len(f) AS n_fields,
         CASE WHEN f[1] IN ('', 'NA') THEN NULL ELSE f[1] END AS station_id,
         CASE WHEN f[2] IN ('', 'NA') THEN NULL ELSE f[2] END AS date_text,
         CASE WHEN f[3] IN ('', 'NA') THEN NULL ELSE f[3] END AS element,
         CASE WHEN f[4] IN ('', 'NA') THEN NULL ELSE f[4] END AS data_text,
         CASE WHEN f[5] IN ('', 'NA') THEN NULL ELSE f[5] END AS m_flag,
         CASE WHEN f[6] IN ('', 'NA') THEN NULL ELSE f[6] END AS q_flag,
         CASE WHEN f[7] IN ('', 'NA') THEN NULL ELSE f[7] END AS s_flag,
         CASE WHEN f[8] IN ('', 'NA') THEN NULL ELSE f[8] END AS obs_time
  FROM obs_split
), obs_classified AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_text, '[0-9]{8}')
              THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END AS obs_date,
         CASE WHEN regexp_full_match(data_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(data_text AS DOUBLE) END AS value
  FROM obs_fields
), obs_reasoned AS (
  SELECT *, CASE WHEN n_fields > 8 THEN 'too_many_fields'
                 WHEN obs_date IS NULL THEN 'bad_date' END AS reason
  FROM obs_classified
), observations AS (
  SELECT file_name, line_no, landed_at, station_id, obs_date, element, value,
         m_flag, q_flag, s_flag, obs_time, CAST(year(obs_date) AS INTEGER) AS year
  FROM obs_reasoned WHERE reason IS NULL
), place_split AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS f
  FROM place_lines WHERE line_no <> 0
), places AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS loc_id,
         NULLIF(f[2], '') AS ags, NULLIF(f[3], '') AS name, NULLIF(f[4], '') AS ascii,
         CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f[5] AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(f[6] AS DOUBLE) END AS lon,
         NULLIF(f[7], '') AS plz,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS einwohner,
         NULLIF(f[9], '') AS kz, NULLIF(f[10], '') AS typ,
         CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS level,
         CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END AS "of"
  FROM place_split WHERE len(f) <= 12
), cities AS (
  SELECT name, lat, lon FROM places WHERE typ = 'Stadt'
), station_list AS (
  SELECT file_name, line_no,
         NULLIF(trim(substring(line, 1, 11)), '') AS station_id,
         NULLIF(trim(substring(line, 13, 8)), '') AS lat_text,
         NULLIF(trim(substring(line, 22, 9)), '') AS lon_text,
         NULLIF(trim(substring(line, 32, 6)), '') AS elev_text,
         NULLIF(trim(substring(line, 39, 2)), '') AS state,
         NULLIF(trim(substring(line, 42, 30)), '') AS station_name,
         NULLIF(trim(substring(line, 73, 3)), '') AS gsn_flag,
         NULLIF(trim(substring(line, 77, 3)), '') AS hcn_crn_flag,
         NULLIF(trim(substring(line, 81, 5)), '') AS wmo_id
  FROM station_lines WHERE trim(line) <> ''
), stations_full AS (
  SELECT file_name, line_no, station_id,
         CASE WHEN regexp_full_match(lat_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(lat_text AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(lon_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(lon_text AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(elev_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(elev_text AS DOUBLE) END AS elevation,
         state, station_name, gsn_flag, hcn_crn_flag, wmo_id
  FROM station_list
), stations AS (
  SELECT station_id, latitude, longitude, state FROM stations_full
), pairs AS (
  SELECT s.station_id, s.latitude, s.longitude, s.state, c.name, c.lat, c.lon
  FROM stations s JOIN cities c
    ON s.latitude BETWEEN c.lat - 0.05 AND c.lat + 0.05
   AND s.longitude BETWEEN c.lon - 0.1 AND c.lon + 0.1
), city_stations AS (
  SELECT station_id, latitude, longitude, state, name, lat, lon FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
      ORDER BY name ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
               latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, state ASC NULLS FIRST) AS pick
    FROM pairs) p
  WHERE pick = 1
), readings_all AS (
  SELECT file_name, station_id, obs_date, value AS reading, year FROM observations
  WHERE element = 'TMAX' AND station_id IN (SELECT station_id FROM city_stations)
), readings AS (
  SELECT station_id, obs_date, reading FROM readings_all
  WHERE file_name IN ('by_year/2020.csv.gz', 'by_year/2021.csv.gz')
), readings_3y AS (
  SELECT station_id, obs_date, reading FROM readings_all
  WHERE file_name IN ('by_year/2019.csv.gz', 'by_year/2020.csv.gz', 'by_year/2021.csv.gz')
), baseline AS (
  SELECT obs_date, median(reading) AS baseline_median FROM readings GROUP BY obs_date
), baseline_3y AS (
  SELECT obs_date, median(reading) AS baseline_median FROM readings_3y GROUP BY obs_date
), city_daily AS (
  SELECT obs_date, name, median(reading) AS city_median
  FROM readings JOIN city_stations USING (station_id)
  WHERE obs_date BETWEEN CAST(DATE '2021-03-31' - INTERVAL 1 YEAR AS DATE) AND DATE '2021-03-31'
  GROUP BY obs_date, name
), hot_days AS (
  SELECT obs_date, name, city_median, baseline_median,
         CAST(city_median >= baseline_median + 30 AS INTEGER) AS hot
  FROM city_daily JOIN baseline USING (obs_date)
), scores AS (
  SELECT name, CAST(SUM(hot) AS BIGINT) AS hotness FROM hot_days GROUP BY name
), city_rank AS (
  SELECT name, hotness, percentile,
         CAST(CASE WHEN floor(percentile * 10) = 10 THEN 9 ELSE floor(percentile * 10) END AS INTEGER) AS percentile_id
  FROM (SELECT *, PERCENT_RANK() OVER (ORDER BY hotness ASC NULLS LAST) AS percentile FROM scores) r
)
