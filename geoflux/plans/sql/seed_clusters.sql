-- Seed pairs: label j from ranks 2j+1 and 2j+2, storing the square of the sums.
WITH sample AS (
  SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS INTEGER) AS rank,
    sample_id, latitude, longitude
  FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)
  QUALIFY rank <= 8
)
SELECT CAST((rank - 1) // 2 AS INTEGER) AS label, count(*) AS count,
  sum(longitude) AS sum_lon, sum(latitude) AS sum_lat,
  sum(longitude) * sum(longitude) AS sumsq_lon, sum(latitude) * sum(latitude) AS sumsq_lat
FROM sample GROUP BY ALL
