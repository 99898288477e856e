-- True size and plain mean position of each fitted cluster.
WITH RECURSIVE pts AS (SELECT sample_id AS id, longitude AS x, latitude AS y FROM geo_samples WHERE isfinite(latitude) AND isfinite(longitude)), numbered AS (
  SELECT id, x, y, row_number() OVER ( ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM pts
), lanes AS (
  SELECT x, y, pos, n, pos % CAST(ceil(n / 2.0) AS BIGINT) AS r FROM numbered
), batch AS (
  SELECT x, y, pos, CAST(r // 50 AS INTEGER) AS step FROM lanes WHERE r % 50 < 10 AND (r // 50) * 50 < n // 2
), total AS (
  SELECT CAST(ceil((max(n) // 2) / 50.0) AS INTEGER) AS steps FROM numbered 
), ranked AS (
  SELECT x, y, row_number() OVER ( ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS rnk,
    count(*) OVER () AS size FROM pts QUALIFY rnk <= 8 AND size >= 8
), seeds AS (
  SELECT CAST((rnk - 1) // 2 AS INTEGER) AS label, CAST(2 AS BIGINT) AS c, sum(x) AS sl, sum(y) AS sa
  FROM ranked GROUP BY ALL
), fit AS (
  SELECT 0 AS step, label, c, sl, sa, sl * sl AS ql, sa * sa AS qa, 'running' AS status FROM seeds
  UNION ALL
  SELECT step, label, c, sl, sa, ql, qa, status FROM (
    WITH cur AS (SELECT * FROM fit WHERE status = 'running'),
    d AS (
      SELECT b.pos, b.x, b.y, cur.label, sqrt((b.x - cur.sl / cur.c) * (b.x - cur.sl / cur.c) / greatest(cur.ql / cur.c - (cur.sl / cur.c) * (cur.sl / cur.c), 1e-12)
          + (b.y - cur.sa / cur.c) * (b.y - cur.sa / cur.c) / greatest(cur.qa / cur.c - (cur.sa / cur.c) * (cur.sa / cur.c), 1e-12)) AS dist
      FROM batch b JOIN cur ON b.step = cur.step
    ), pick AS (
      SELECT pos, x, y, first(label ORDER BY dist, label) AS label FROM d GROUP BY ALL
    ), agg AS (
      SELECT label, count(*) AS bc, sum(x) AS bsl, sum(y) AS bsa, sum(x * x) AS bql, sum(y * y) AS bqa
      FROM pick GROUP BY ALL
    ), upd AS (
      SELECT cur.step + 1 AS step, cur.label, cur.c + coalesce(agg.bc, 0) AS c,
        cur.sl + coalesce(agg.bsl, 0) AS sl, cur.sa + coalesce(agg.bsa, 0) AS sa,
        cur.ql + coalesce(agg.bql, 0) AS ql, cur.qa + coalesce(agg.bqa, 0) AS qa,
        cur.sl / cur.c AS old_l, cur.sa / cur.c AS old_a
      FROM cur LEFT JOIN agg ON cur.label = agg.label
    )
    SELECT upd.step, label, c, sl, sa, ql, qa,
      CASE WHEN bool_and(abs(sl / c - old_l) < 0.1 AND abs(sa / c - old_a) < 0.1) OVER () THEN 'converged'
           WHEN upd.step >= total.steps THEN 'exhausted' ELSE 'running' END AS status
    FROM upd , total
  )
), final AS (
  SELECT * FROM fit QUALIFY step = max(step) OVER ()
), labelled AS (
  SELECT p.id, first(f.label ORDER BY sqrt((p.x - f.sl / f.c) * (p.x - f.sl / f.c) / greatest(f.ql / f.c - (f.sl / f.c) * (f.sl / f.c), 1e-12)
    + (p.y - f.sa / f.c) * (p.y - f.sa / f.c) / greatest(f.qa / f.c - (f.sa / f.c) * (f.sa / f.c), 1e-12)), f.label) AS label, min(sqrt((p.x - f.sl / f.c) * (p.x - f.sl / f.c) / greatest(f.ql / f.c - (f.sl / f.c) * (f.sl / f.c), 1e-12)
    + (p.y - f.sa / f.c) * (p.y - f.sa / f.c) / greatest(f.qa / f.c - (f.sa / f.c) * (f.sa / f.c), 1e-12))) AS distance
  FROM pts p, final f GROUP BY p.id
)
SELECT l.label, count(*) AS points, avg(p.x) AS mean_lon, avg(p.y) AS mean_lat
FROM labelled l JOIN pts p ON l.id = p.id GROUP BY l.label
