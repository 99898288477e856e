-- Per saved history: paired seeds, counts that never fall, no recorded converged step.
WITH docs AS (
  SELECT doc_id, body FROM history_docs
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
), keyed AS (
  SELECT doc_id, body, unnest(json_keys(body)) AS k FROM docs
), snaps AS (
  SELECT doc_id, CAST(k AS INTEGER) AS iteration, json_extract(body, '$."' || k || '"') AS s,
    TRY_CAST(json_extract(body, '$.max_long') AS INTEGER) AS max_long,
    TRY_CAST(json_extract(body, '$.min_long') AS INTEGER) AS min_long,
    TRY_CAST(json_extract(body, '$.max_lat') AS INTEGER) AS max_lat,
    TRY_CAST(json_extract(body, '$.min_lat') AS INTEGER) AS min_lat
  FROM keyed WHERE regexp_full_match(k, '[0-9]+')
), view AS (
  SELECT doc_id, iteration,
    unnest(CAST(json_extract(s, '$.label') AS INTEGER[])) AS label,
    unnest(CAST(json_extract(s, '$.count') AS BIGINT[])) AS count,
    unnest(CAST(json_extract(s, '$.longitude') AS DOUBLE[])) AS longitude,
    unnest(CAST(json_extract(s, '$.latitude') AS DOUBLE[])) AS latitude,
    unnest(CAST(json_extract(s, '$.width') AS DOUBLE[])) AS width,
    unnest(CAST(json_extract(s, '$.height') AS DOUBLE[])) AS height,
    max_long, min_long, max_lat, min_lat
  FROM snaps
), moves AS (
  SELECT c.doc_id, c.iteration, c.label, c.longitude - p.longitude AS dlon, c.latitude - p.latitude AS dlat
  FROM view c JOIN view p ON c.doc_id = p.doc_id AND c.label = p.label AND p.iteration = c.iteration - 1
  WHERE c.iteration >= 1
), tested AS (
  SELECT *, bool_and(abs(dlon) < 0.1 AND abs(dlat) < 0.1) OVER (PARTITION BY doc_id, iteration) AS step_converged
  FROM moves
), seeds AS (
  SELECT doc_id, CAST(count(DISTINCT label) AS INTEGER) AS k,
    bool_and(coalesce(count = 2
      AND abs(width - abs(longitude) * sqrt(2.0) / 10) <= 1e-9 * abs(abs(longitude) * sqrt(2.0) / 10)
      AND abs(height - abs(latitude) * sqrt(2.0) / 10) <= 1e-9 * abs(abs(latitude) * sqrt(2.0) / 10), false)) AS seeds_ok
  FROM view WHERE iteration = 0 GROUP BY doc_id
), falls AS (
  SELECT c.doc_id, bool_or(c.count < p.count) AS falls
  FROM view c JOIN view p ON c.doc_id = p.doc_id AND c.label = p.label AND p.iteration = c.iteration - 1
  GROUP BY c.doc_id
), conv AS (
  SELECT doc_id, bool_or(step_converged) AS any_converged FROM tested GROUP BY doc_id
), d AS (
  SELECT doc_id, CAST(count(DISTINCT iteration) AS INTEGER) AS iterations FROM view GROUP BY doc_id
)
SELECT d.doc_id, seeds.k, d.iterations, coalesce(seeds.seeds_ok, false) AS seeds_ok,
  NOT coalesce(falls.falls, false) AS counts_ok, NOT coalesce(conv.any_converged, false) AS moves_ok
FROM d LEFT JOIN seeds ON d.doc_id = seeds.doc_id LEFT JOIN falls ON d.doc_id = falls.doc_id
  LEFT JOIN conv ON d.doc_id = conv.doc_id
