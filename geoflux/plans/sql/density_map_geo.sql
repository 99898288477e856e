-- Equalized 500 by 500 map of the usable samples, spread at the smallest radius up to 25 reaching density 0.32.
WITH pts AS (SELECT longitude, latitude FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)), e AS (
  SELECT min(longitude) AS x0, max(longitude) AS x1, min(latitude) AS y0, max(latitude) AS y1 FROM pts
), grid AS (
  SELECT CAST(CASE WHEN x1 > x0 THEN least(floor((longitude - x0) / (x1 - x0) * 500), 500 - 1) ELSE 0 END AS INTEGER) AS px, CAST(CASE WHEN y1 > y0 THEN least(floor((latitude - y0) / (y1 - y0) * 500), 500 - 1) ELSE 0 END AS INTEGER) AS py, count(*) AS n
  FROM pts, e GROUP BY ALL
), shaded AS (
  SELECT px, py, cume_dist() OVER (ORDER BY n) AS shade FROM grid
), radii AS (
  SELECT range AS r FROM range(0, 25 + 1)
), offsets AS (
  SELECT r, dx.range AS dx, dy.range AS dy FROM radii, range(-r, r + 1) dx, range(-r, r + 1) dy
  WHERE dx.range * dx.range + dy.range * dy.range <= (r + 0.5) * (r + 0.5)
), spread AS (
  SELECT r, px + dx AS px, py + dy AS py, max(shade) AS shade FROM shaded, offsets
  WHERE px + dx BETWEEN 0 AND 500 - 1 AND py + dy BETWEEN 0 AND 500 - 1
  GROUP BY ALL
), neighbours AS (
  SELECT dx.range AS dx, dy.range AS dy FROM range(-1, 2) dx, range(-1, 2) dy WHERE dx.range <> 0 OR dy.range <> 0
), density AS (
  SELECT s.r, count(t.px) / (8.0 * (SELECT count(*) FROM spread u WHERE u.r = s.r)) AS d
  FROM spread s CROSS JOIN neighbours nb
  LEFT JOIN spread t ON t.r = s.r AND t.px = s.px + nb.dx AND t.py = s.py + nb.dy
  GROUP BY s.r
), chosen AS (
  SELECT coalesce(min(r) FILTER (WHERE d >= 0.32), 25) AS radius FROM density
)
SELECT s.px, s.py, s.shade, CAST(c.radius AS INTEGER) AS radius FROM spread s JOIN chosen c ON s.r = c.radius
