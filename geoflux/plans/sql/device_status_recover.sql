-- Fixes on lines that separate their fields by bars or slashes.
WITH commas AS (
  SELECT line_id, line, string_split(line, ',') AS p FROM status_lines
), judged AS (
  SELECT line_id, line, nullif(p[2], '') AS model, CASE WHEN regexp_full_match(p[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[13] = 'NaN' THEN CAST(p[13] AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(p[14], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[14] = 'NaN' THEN CAST(p[14] AS DOUBLE) END AS longitude FROM commas
), lost AS (
  SELECT line_id, line FROM judged WHERE NOT (coalesce(regexp_matches(model, '[^\x00-\x20]'), false) AND coalesce(latitude <> 0 AND longitude <> 0, false))
), split AS (
  SELECT line_id, CASE WHEN len(string_split(line, '|')) >= 14 THEN '|' ELSE '/' END AS delimiter,
    CASE WHEN len(string_split(line, '|')) >= 14 THEN string_split(line, '|')
      -- The slashes of a leading date are hidden while the line is split.
      ELSE string_split(regexp_replace(line, '^("?[0-9]{4})/([0-9]{2})/([0-9]{2})', '\1' || chr(1) || '\2' || chr(1) || '\3'), '/') END AS p
  FROM lost
), typed AS (
  SELECT line_id, delimiter, nullif(replace(p[1], chr(1), '/'), '') AS date, nullif(p[2], '') AS model,
    CASE WHEN regexp_full_match(p[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[13] = 'NaN' THEN CAST(p[13] AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(p[14], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[14] = 'NaN' THEN CAST(p[14] AS DOUBLE) END AS longitude
  FROM split WHERE len(p) >= 14
)
SELECT line_id, delimiter, date, string_split(model, ' ')[1] AS manufacturer,
  CASE WHEN contains(model, ' ') THEN substr(model, instr(model, ' ') + 1) END AS model, latitude, longitude
FROM typed WHERE coalesce(regexp_matches(model, '[^\x00-\x20]'), false) AND coalesce(latitude <> 0 AND longitude <> 0, false)
