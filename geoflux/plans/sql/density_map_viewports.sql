-- One equalized raster of the parsed places per map window.
WITH split AS (
  SELECT line_id, line, string_split(line, ' ') AS p FROM place_lines
), typed AS (
  SELECT line_id, CASE WHEN regexp_full_match(p[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[1] = 'NaN' THEN CAST(p[1] AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(p[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[2] = 'NaN' THEN CAST(p[2] AS DOUBLE) END AS longitude, nullif(p[3], '') AS link
  FROM split
), parsed_places AS (
  SELECT line_id, latitude, longitude, link FROM typed WHERE isfinite(latitude) AND isfinite(longitude)
), cells AS (
  SELECT v.viewport_id,
    CAST(CASE WHEN v.max_lon > v.min_lon THEN least(floor((p.longitude - v.min_lon) / (v.max_lon - v.min_lon) * v.width_px), v.width_px - 1) ELSE 0 END AS INTEGER) AS px,
    CAST(CASE WHEN v.max_lat > v.min_lat THEN least(floor((p.latitude - v.min_lat) / (v.max_lat - v.min_lat) * v.height_px), v.height_px - 1) ELSE 0 END AS INTEGER) AS py
  FROM parsed_places p JOIN viewports v
    ON p.longitude BETWEEN v.min_lon AND v.max_lon AND p.latitude BETWEEN v.min_lat AND v.max_lat
), grid AS (
  SELECT viewport_id, px, py, count(*) AS n FROM cells GROUP BY ALL
)
SELECT viewport_id, px, py, n, cume_dist() OVER (PARTITION BY viewport_id ORDER BY n) AS shade FROM grid
