-- Distinct devices per manufacturer on each day, and in the 7 and 28 days up to it.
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
), once AS (
  SELECT DISTINCT ON (line_id) * FROM parsed ORDER BY line_id
), usable AS (
  SELECT string_split(model, ' ')[1] AS manufacturer, device_id,
    try_strptime(substr(date, 1, 4) || '-' || substr(date, 6, 2) || '-' || substr(date, 9, 2) || ' '
      || substr(date, 12, 8) || CASE WHEN length(date) > 19 THEN substr(date, 20, 4) ELSE '.000' END,
      '%Y-%m-%d %H:%M:%S.%g') AS ts
  FROM once
  WHERE coalesce(regexp_matches(model, '[^\x00-\x20]'), false) AND coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0, false) AND device_id IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    AND regexp_matches(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2}[ :]|[0-9]{4}/[0-9]{2}/[0-9]{2} )[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$')
), active AS (
  SELECT DISTINCT manufacturer, device_id, CAST(ts AS DATE) AS fixed_on FROM usable WHERE ts IS NOT NULL
), days AS (
  SELECT DISTINCT manufacturer, fixed_on + CAST(d AS INTEGER) AS day
  FROM active, range(28) AS r(d)
  WHERE fixed_on + CAST(d AS INTEGER) <= (SELECT max(fixed_on) FROM active)
)
SELECT days.manufacturer, day,
  count(DISTINCT device_id) FILTER (WHERE fixed_on = day) AS devices_1d,
  count(DISTINCT device_id) FILTER (WHERE fixed_on > day - 7) AS devices_7d,
  count(DISTINCT device_id) AS devices_28d
FROM days JOIN active ON active.manufacturer = days.manufacturer AND fixed_on <= day AND fixed_on > day - 28
GROUP BY days.manufacturer, day
