-- Samples that cannot be points, with the reason.
SELECT sample_id,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinate' ELSE 'non_finite_coordinate' END AS reason
FROM geo_samples
WHERE NOT coalesce(isfinite(latitude) AND isfinite(longitude), false)
