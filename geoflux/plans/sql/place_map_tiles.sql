-- Linked places per map cell, for zoom levels 0 to 10.
WITH split AS (
  SELECT line_id, line, string_split(line, ' ') AS p FROM place_lines
), typed AS (
  SELECT line_id, CASE WHEN regexp_full_match(p[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[1] = 'NaN' THEN CAST(p[1] AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(p[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR p[2] = 'NaN' THEN CAST(p[2] AS DOUBLE) END AS longitude, nullif(p[3], '') AS link
  FROM split
), parsed_places AS (
  SELECT line_id, latitude, longitude, link FROM typed WHERE isfinite(latitude) AND isfinite(longitude)
), cells AS (
  SELECT CAST(z AS INTEGER) AS zoom,
    CAST(least(floor((longitude + 180) / 360 * (500 * pow(2, z))), 500 * pow(2, z) - 1) AS INTEGER) AS x,
    CAST(least(floor((latitude + 90) / 180 * (500 * pow(2, z))), 500 * pow(2, z) - 1) AS INTEGER) AS y, count(*) AS n
  FROM parsed_places, range(11) AS r(z)
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
  GROUP BY ALL
)
SELECT zoom, x // 500 AS tile_x, y // 500 AS tile_y, x % 500 AS px, y % 500 AS py, n,
  cume_dist() OVER (PARTITION BY zoom ORDER BY n) AS shade
FROM cells
