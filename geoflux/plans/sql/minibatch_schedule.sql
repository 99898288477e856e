-- Rows each mini-batch step reads: 2 lanes, stride 50, take 10.
WITH p AS (
  SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS pos, count(*) OVER () AS n
  FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)
), q AS (
  SELECT sample_id, pos, n, pos % CAST(ceil(n / 2.0) AS BIGINT) AS r FROM p
)
SELECT sample_id, pos, CAST(r // 50 AS INTEGER) AS step
FROM q WHERE r % 50 < 10 AND (r // 50) * 50 < n // 2
