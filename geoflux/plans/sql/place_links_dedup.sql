-- Distinct places with the number of their repeats.
WITH split AS (
  SELECT line_id, line, string_split(line, ' ') AS p FROM place_lines
), typed AS (
  SELECT line_id, CASE WHEN regexp_full_match(p[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[1] = 'NaN' THEN CAST(p[1] AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(p[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[2] = 'NaN' THEN CAST(p[2] AS DOUBLE) END AS longitude, nullif(p[3], '') AS link
  FROM split
), parsed_places AS (
  SELECT line_id, latitude, longitude, link FROM typed WHERE isfinite(latitude) AND isfinite(longitude)
)
SELECT min(line_id) AS line_id, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, link, count(*) - 1 AS repeats
FROM parsed_places GROUP BY latitude + 0.0, longitude + 0.0, link
