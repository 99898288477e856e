-- Readings that share place, source and capture time with another one.
SELECT sample_id, min(sample_id) OVER same AS first_sample_id, count(*) OVER same AS readings
FROM geo_samples
WINDOW same AS (PARTITION BY latitude, longitude, source, captured_at)
QUALIFY readings > 1
