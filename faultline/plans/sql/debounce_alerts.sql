-- Alerts from positive scores spaced ten rows after the last kept alert ended (recursive walk).
WITH RECURSIVE d AS (SELECT DISTINCT * FROM fault_dataset),
p AS (
  SELECT fault_label, engine_id, cycle, anomaly_score, row_number() OVER (PARTITION BY fault_label, engine_id ORDER BY cycle) - 1 AS i,
    count(*) OVER (PARTITION BY fault_label, engine_id) AS n, fault_label::VARCHAR || '|' || coalesce(engine_id::VARCHAR, '') AS k FROM d
), cand AS (
  SELECT *, least(i + 3, n) AS e, row_number() OVER (PARTITION BY k ORDER BY i) AS j FROM p WHERE anomaly_score > 0
), walk(k, j, last, acc) AS (
  SELECT k, 0::BIGINT, -100::BIGINT, false FROM (SELECT DISTINCT k FROM cand)
  UNION ALL
  SELECT w.k, w.j + 1, CASE WHEN x.i - w.last >= 10 THEN x.e ELSE w.last END::BIGINT, x.i - w.last >= 10
  FROM walk w JOIN cand x ON x.k = w.k AND x.j = w.j + 1
)
SELECT x.fault_label::INT AS fault_label, x.engine_id, x.cycle, x.i::BIGINT AS position, (x.e - 1)::BIGINT AS end_position
FROM walk w JOIN cand x ON x.k = w.k AND x.j = w.j WHERE w.acc
