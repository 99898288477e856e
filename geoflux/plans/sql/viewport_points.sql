-- Every (map window, usable sample inside it) pair.
SELECT v.viewport_id, g.sample_id, g.latitude, g.longitude
FROM viewports v JOIN (SELECT * FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)) g
  ON g.longitude BETWEEN v.min_lon AND v.max_lon AND g.latitude BETWEEN v.min_lat AND v.max_lat
