-- Rows, usable points, their extent and padded integer bounds.
WITH s AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE isfinite(latitude) AND isfinite(longitude)) AS points,
    min(longitude) FILTER (WHERE isfinite(latitude) AND isfinite(longitude)) AS min_lon,
    max(longitude) FILTER (WHERE isfinite(latitude) AND isfinite(longitude)) AS max_lon,
    min(latitude) FILTER (WHERE isfinite(latitude) AND isfinite(longitude)) AS min_lat,
    max(latitude) FILTER (WHERE isfinite(latitude) AND isfinite(longitude)) AS max_lat
  FROM geo_samples
)
SELECT rows, points, min_lon, max_lon, min_lat, max_lat,
  CAST(trunc(max_lon) AS INTEGER) + 1 AS max_long, CAST(trunc(min_lon) AS INTEGER) - 1 AS min_long,
  CAST(trunc(max_lat) AS INTEGER) + 1 AS max_lat_pad, CAST(trunc(min_lat) AS INTEGER) - 1 AS min_lat_pad
FROM s
