-- The spike fault (label 4) on every engine, tagged with its catalogue class.
WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), ctx AS (
  SELECT *,
    row_number() OVER (PARTITION BY engine_id ORDER BY cycle) - 1 AS i,
    count(*) OVER (PARTITION BY engine_id) AS n,
    stddev_pop(CASE WHEN NOT isnan(sensor_9) THEN sensor_9 END) OVER (PARTITION BY engine_id) AS sd,
    coalesce(engine_id::VARCHAR, '') AS k
  FROM cur
), pick AS (
  SELECT *, (('0x' || substr(md5('42|spike.pick|' || k || '|' || i::VARCHAR), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u
  FROM ctx
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY u, i) AS r FROM pick
), cand AS (
  SELECT k, i AS c, n, sd,
    least(i + 1 + floor(3 * (('0x' || substr(md5('42|spike.duration|' || k || '|' || i::VARCHAR), 1, 13))::BIGINT + 0.5) / 4503599627370496.0), n) AS e,
    (3 + 2 * (('0x' || substr(md5('42|spike.magnitude|' || k || '|' || i::VARCHAR), 1, 13))::BIGINT + 0.5) / 4503599627370496.0) * sd AS g
  FROM ranked WHERE r <= greatest(1, floor(0.05 * n))
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY c) AS j FROM cand
), walk(k, j, last, acc) AS (
  SELECT k, 0::BIGINT, -100::BIGINT, false FROM (SELECT DISTINCT k FROM numbered)
  UNION ALL
  SELECT w.k, w.j + 1,
    CASE WHEN x.c - w.last >= 10 THEN x.e ELSE w.last END::BIGINT,
    x.c - w.last >= 10
  FROM walk w JOIN numbered x ON x.k = w.k AND x.j = w.j + 1
), accepted AS (
  SELECT x.k, x.c, x.e, x.g FROM walk w JOIN numbered x ON x.k = w.k AND x.j = w.j WHERE w.acc
), gains AS (
  SELECT a.k, p.i, a.g FROM accepted a JOIN ctx p ON p.k = a.k AND p.i >= a.c AND p.i < a.e
)
SELECT engine_id, cycle, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4,
  sensor_5, sensor_6, sensor_7, sensor_8,
  CASE WHEN gains.g IS NOT NULL AND NOT isnan(sensor_9) THEN sensor_9 + gains.g ELSE sensor_9 END AS sensor_9,
  sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18,
  sensor_19, sensor_20, sensor_21,
  c.fault_label, c.fault_type, c.fault_target
FROM ctx LEFT JOIN gains ON gains.k = ctx.k AND gains.i = ctx.i
CROSS JOIN (SELECT * FROM fault_catalog WHERE fault_label = 4) c
