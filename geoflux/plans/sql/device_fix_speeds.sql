-- Speed of each device since its previous fix.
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
  SELECT line_id, device_id, latitude, longitude,
    try_strptime(substr(date, 1, 4) || '-' || substr(date, 6, 2) || '-' || substr(date, 9, 2) || ' '
      || substr(date, 12, 8) || CASE WHEN length(date) > 19 THEN substr(date, 20, 4) ELSE '.000' END,
      '%Y-%m-%d %H:%M:%S.%g') AS ts
  FROM once
  WHERE coalesce(regexp_matches(model, '[^\x00-\x20]'), false) AND coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0, false) AND device_id IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    AND regexp_matches(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2}[ :]|[0-9]{4}/[0-9]{2}/[0-9]{2} )[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$')
), steps AS (
  SELECT device_id, line_id, ts, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS us,
    lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, latitude AS lat2, longitude AS lon2
  FROM usable WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, line_id)
), d AS (
  SELECT device_id, line_id, ts, us / 1e6 AS seconds,
    pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
      + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2) AS h
  FROM steps
), moved AS (
  SELECT *, CASE WHEN h IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(greatest(h, 0), 1))) END AS km FROM d
)
SELECT device_id, line_id, ts AS fixed_at, km, seconds, CASE WHEN seconds > 0 THEN km / seconds * 3600 END AS kmh,
  coalesce(km > 1000 * seconds / 3600, false) AS bad_fix
FROM moved
