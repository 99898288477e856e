-- Every valid saved history as rows of (document, iteration, label) with the bounds.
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
)
SELECT doc_id, iteration, label, count, longitude, latitude, width, height, max_long, min_long, max_lat, min_lat FROM view
