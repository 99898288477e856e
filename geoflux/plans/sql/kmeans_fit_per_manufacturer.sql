-- One fit per manufacturer with at least eight points.
WITH RECURSIVE parts AS (
  SELECT line_id, string_split(line, ',') AS p FROM status_lines
), parsed AS (
  SELECT line_id, nullif(p[2], '') AS model,
    CASE WHEN regexp_full_match(nullif(p[13], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR nullif(p[13], '') = 'NaN' THEN CAST(nullif(p[13], '') AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(nullif(p[14], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR nullif(p[14], '') = 'NaN' THEN CAST(nullif(p[14], '') AS DOUBLE) END AS longitude
  FROM parts
), clean AS (
  SELECT line_id,
    CASE WHEN strpos(model, ' ') > 0 THEN substr(model, 1, strpos(model, ' ') - 1) ELSE model END AS manufacturer,
    latitude, longitude
  FROM parsed
  WHERE coalesce(regexp_matches(model, '[^\x00-\x20]'), false)
    AND coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0, false)
), pts AS (SELECT DISTINCT manufacturer AS g, line_id AS id, longitude AS x, latitude AS y FROM clean WHERE isfinite(latitude) AND isfinite(longitude)), numbered AS (
  SELECT g, id, x, y, row_number() OVER (PARTITION BY g ORDER BY id) - 1 AS pos, count(*) OVER (PARTITION BY g) AS n FROM pts
), lanes AS (
  SELECT g, x, y, pos, n, pos % CAST(ceil(n / 2.0) AS BIGINT) AS r FROM numbered
), batch AS (
  SELECT g, x, y, pos, CAST(r // 50 AS INTEGER) AS step FROM lanes WHERE r % 50 < 10 AND (r // 50) * 50 < n // 2
), total AS (
  SELECT g, CAST(ceil((max(n) // 2) / 50.0) AS INTEGER) AS steps FROM numbered GROUP BY g
), ranked AS (
  SELECT g, x, y, row_number() OVER (PARTITION BY g ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS rnk,
    count(*) OVER (PARTITION BY g) AS size FROM pts QUALIFY rnk <= 8 AND size >= 8
), seeds AS (
  SELECT g, CAST((rnk - 1) // 2 AS INTEGER) AS label, CAST(2 AS BIGINT) AS c, sum(x) AS sl, sum(y) AS sa
  FROM ranked GROUP BY ALL
), fit AS (
  SELECT g, 0 AS step, label, c, sl, sa, sl * sl AS ql, sa * sa AS qa, 'running' AS status FROM seeds
  UNION ALL
  SELECT g, step, label, c, sl, sa, ql, qa, status FROM (
    WITH cur AS (SELECT * FROM fit WHERE status = 'running'),
    d AS (
      SELECT b.g, b.pos, b.x, b.y, cur.label, sqrt((b.x - cur.sl / cur.c) * (b.x - cur.sl / cur.c) / greatest(cur.ql / cur.c - (cur.sl / cur.c) * (cur.sl / cur.c), 1e-12)
          + (b.y - cur.sa / cur.c) * (b.y - cur.sa / cur.c) / greatest(cur.qa / cur.c - (cur.sa / cur.c) * (cur.sa / cur.c), 1e-12)) AS dist
      FROM batch b JOIN cur ON b.step = cur.step AND b.g = cur.g
    ), pick AS (
      SELECT g, pos, x, y, first(label ORDER BY dist, label) AS label FROM d GROUP BY ALL
    ), agg AS (
      SELECT g, label, count(*) AS bc, sum(x) AS bsl, sum(y) AS bsa, sum(x * x) AS bql, sum(y * y) AS bqa
      FROM pick GROUP BY ALL
    ), upd AS (
      SELECT cur.g, cur.step + 1 AS step, cur.label, cur.c + coalesce(agg.bc, 0) AS c,
        cur.sl + coalesce(agg.bsl, 0) AS sl, cur.sa + coalesce(agg.bsa, 0) AS sa,
        cur.ql + coalesce(agg.bql, 0) AS ql, cur.qa + coalesce(agg.bqa, 0) AS qa,
        cur.sl / cur.c AS old_l, cur.sa / cur.c AS old_a
      FROM cur LEFT JOIN agg ON cur.label = agg.label AND cur.g = agg.g
    )
    SELECT upd.g, upd.step, label, c, sl, sa, ql, qa,
      CASE WHEN bool_and(abs(sl / c - old_l) < 0.1 AND abs(sa / c - old_a) < 0.1) OVER (PARTITION BY upd.g) THEN 'converged'
           WHEN upd.step >= total.steps THEN 'exhausted' ELSE 'running' END AS status
    FROM upd JOIN total ON upd.g = total.g
  )
), final AS (
  SELECT * FROM fit QUALIFY step = max(step) OVER (PARTITION BY g)
)
SELECT g AS manufacturer, label, c AS count, sl / c AS longitude, sa / c AS latitude, sqrt(ql / c) / 10 AS width,
  sqrt(qa / c) / 10 AS height, step AS steps, status AS stop_reason FROM final
