-- Usable samples inside each map window, bounds inclusive.
SELECT v.viewport_id, count(g.sample_id) AS points
FROM viewports v LEFT JOIN (SELECT * FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)) g
  ON g.longitude BETWEEN v.min_lon AND v.max_lon AND g.latitude BETWEEN v.min_lat AND v.max_lat
GROUP BY v.viewport_id
