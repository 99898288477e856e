-- Cleaned fixes as they read back from headerless files: empty fields are null.
WITH parts AS (
  SELECT line_id, file_name, line_no, received_at, line, string_split(line, ',') AS p
  FROM status_lines
), parsed AS (
  SELECT line_id, file_name, line_no, received_at, line,
    nullif(p[1], '') AS date,
    nullif(p[2], '') AS model,
    nullif(p[3], '') AS device_id,
    nullif(p[4], '') AS f4,
    nullif(p[5], '') AS f5,
    nullif(p[6], '') AS f6,
    nullif(p[7], '') AS f7,
    nullif(p[8], '') AS f8,
    nullif(p[9], '') AS f9,
    nullif(p[10], '') AS f10,
    nullif(p[11], '') AS f11,
    nullif(p[12], '') AS f12,
    CASE WHEN regexp_full_match(nullif(p[13], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR nullif(p[13], '') = 'NaN' THEN CAST(nullif(p[13], '') AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(nullif(p[14], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR nullif(p[14], '') = 'NaN' THEN CAST(nullif(p[14], '') AS DOUBLE) END AS longitude
  FROM parts
), clean AS (
  SELECT line_id, date,
    CASE WHEN strpos(model, ' ') > 0 THEN substr(model, 1, strpos(model, ' ') - 1) ELSE model END AS manufacturer,
    CASE WHEN strpos(model, ' ') > 0 THEN substr(model, strpos(model, ' ') + 1) END AS model,
    latitude, longitude
  FROM parsed
  WHERE coalesce(regexp_matches(model, '[^\x00-\x20]'), false) AND coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0, false)
)
SELECT date AS timestamp, nullif(manufacturer, '') AS name, nullif(model, '') AS code,
  latitude AS lat, longitude AS long
FROM clean
