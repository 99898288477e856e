-- Point counts per occupied cell of a 500 by 500 grid over the usable samples' extent.
WITH pts AS (
  SELECT longitude, latitude FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)
), e AS (
  SELECT min(longitude) AS x0, max(longitude) AS x1, min(latitude) AS y0, max(latitude) AS y1 FROM pts
)
SELECT CAST(CASE WHEN x1 > x0 THEN least(floor((longitude - x0) / (x1 - x0) * 500), 500 - 1) ELSE 0 END AS INTEGER) AS px, CAST(CASE WHEN y1 > y0 THEN least(floor((latitude - y0) / (y1 - y0) * 500), 500 - 1) ELSE 0 END AS INTEGER) AS py, count(*) AS n
FROM pts, e GROUP BY ALL
