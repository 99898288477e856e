-- The eight usable samples first in md5('42:' || sample_id) order.
WITH sample AS (
  SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS INTEGER) AS rank,
    sample_id, latitude, longitude
  FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)
  QUALIFY rank <= 8
)
SELECT rank, sample_id, latitude, longitude FROM sample
