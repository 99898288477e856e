-- Status of every saved history: invalid JSON, missing bounds, or ok.
SELECT doc_id, file_name,
  CASE WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN 'invalid_json'
       WHEN NOT (json_exists(body, '$.max_long') AND json_exists(body, '$.min_long')
                 AND json_exists(body, '$.max_lat') AND json_exists(body, '$.min_lat')) THEN 'missing_bounds'
       ELSE 'ok' END AS status
FROM history_docs
