-- Per faulty label and target sensor: pairs with the healthy copy and their deltas.
WITH d AS (SELECT DISTINCT * FROM fault_dataset)
SELECT 1 AS fault_label, 'sensor_2' AS sensor, count(*) FILTER (WHERE f.sensor_2 IS NOT NULL AND NOT isnan(f.sensor_2) AND h.sensor_2 IS NOT NULL AND NOT isnan(h.sensor_2))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_2 IS NOT NULL AND NOT isnan(f.sensor_2) AND h.sensor_2 IS NOT NULL AND NOT isnan(h.sensor_2) AND f.sensor_2 <> h.sensor_2)::BIGINT AS changed,
  avg(f.sensor_2 - h.sensor_2) FILTER (WHERE f.sensor_2 IS NOT NULL AND NOT isnan(f.sensor_2) AND h.sensor_2 IS NOT NULL AND NOT isnan(h.sensor_2)) AS mean_delta, avg(abs(f.sensor_2 - h.sensor_2)) FILTER (WHERE f.sensor_2 IS NOT NULL AND NOT isnan(f.sensor_2) AND h.sensor_2 IS NOT NULL AND NOT isnan(h.sensor_2)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 1) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
UNION ALL
SELECT 1 AS fault_label, 'sensor_7' AS sensor, count(*) FILTER (WHERE f.sensor_7 IS NOT NULL AND NOT isnan(f.sensor_7) AND h.sensor_7 IS NOT NULL AND NOT isnan(h.sensor_7))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_7 IS NOT NULL AND NOT isnan(f.sensor_7) AND h.sensor_7 IS NOT NULL AND NOT isnan(h.sensor_7) AND f.sensor_7 <> h.sensor_7)::BIGINT AS changed,
  avg(f.sensor_7 - h.sensor_7) FILTER (WHERE f.sensor_7 IS NOT NULL AND NOT isnan(f.sensor_7) AND h.sensor_7 IS NOT NULL AND NOT isnan(h.sensor_7)) AS mean_delta, avg(abs(f.sensor_7 - h.sensor_7)) FILTER (WHERE f.sensor_7 IS NOT NULL AND NOT isnan(f.sensor_7) AND h.sensor_7 IS NOT NULL AND NOT isnan(h.sensor_7)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 1) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
UNION ALL
SELECT 2 AS fault_label, 'sensor_4' AS sensor, count(*) FILTER (WHERE f.sensor_4 IS NOT NULL AND NOT isnan(f.sensor_4) AND h.sensor_4 IS NOT NULL AND NOT isnan(h.sensor_4))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_4 IS NOT NULL AND NOT isnan(f.sensor_4) AND h.sensor_4 IS NOT NULL AND NOT isnan(h.sensor_4) AND f.sensor_4 <> h.sensor_4)::BIGINT AS changed,
  avg(f.sensor_4 - h.sensor_4) FILTER (WHERE f.sensor_4 IS NOT NULL AND NOT isnan(f.sensor_4) AND h.sensor_4 IS NOT NULL AND NOT isnan(h.sensor_4)) AS mean_delta, avg(abs(f.sensor_4 - h.sensor_4)) FILTER (WHERE f.sensor_4 IS NOT NULL AND NOT isnan(f.sensor_4) AND h.sensor_4 IS NOT NULL AND NOT isnan(h.sensor_4)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 2) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
UNION ALL
SELECT 2 AS fault_label, 'sensor_8' AS sensor, count(*) FILTER (WHERE f.sensor_8 IS NOT NULL AND NOT isnan(f.sensor_8) AND h.sensor_8 IS NOT NULL AND NOT isnan(h.sensor_8))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_8 IS NOT NULL AND NOT isnan(f.sensor_8) AND h.sensor_8 IS NOT NULL AND NOT isnan(h.sensor_8) AND f.sensor_8 <> h.sensor_8)::BIGINT AS changed,
  avg(f.sensor_8 - h.sensor_8) FILTER (WHERE f.sensor_8 IS NOT NULL AND NOT isnan(f.sensor_8) AND h.sensor_8 IS NOT NULL AND NOT isnan(h.sensor_8)) AS mean_delta, avg(abs(f.sensor_8 - h.sensor_8)) FILTER (WHERE f.sensor_8 IS NOT NULL AND NOT isnan(f.sensor_8) AND h.sensor_8 IS NOT NULL AND NOT isnan(h.sensor_8)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 2) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
UNION ALL
SELECT 3 AS fault_label, 'sensor_3' AS sensor, count(*) FILTER (WHERE f.sensor_3 IS NOT NULL AND NOT isnan(f.sensor_3) AND h.sensor_3 IS NOT NULL AND NOT isnan(h.sensor_3))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_3 IS NOT NULL AND NOT isnan(f.sensor_3) AND h.sensor_3 IS NOT NULL AND NOT isnan(h.sensor_3) AND f.sensor_3 <> h.sensor_3)::BIGINT AS changed,
  avg(f.sensor_3 - h.sensor_3) FILTER (WHERE f.sensor_3 IS NOT NULL AND NOT isnan(f.sensor_3) AND h.sensor_3 IS NOT NULL AND NOT isnan(h.sensor_3)) AS mean_delta, avg(abs(f.sensor_3 - h.sensor_3)) FILTER (WHERE f.sensor_3 IS NOT NULL AND NOT isnan(f.sensor_3) AND h.sensor_3 IS NOT NULL AND NOT isnan(h.sensor_3)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 3) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
UNION ALL
SELECT 4 AS fault_label, 'sensor_9' AS sensor, count(*) FILTER (WHERE f.sensor_9 IS NOT NULL AND NOT isnan(f.sensor_9) AND h.sensor_9 IS NOT NULL AND NOT isnan(h.sensor_9))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_9 IS NOT NULL AND NOT isnan(f.sensor_9) AND h.sensor_9 IS NOT NULL AND NOT isnan(h.sensor_9) AND f.sensor_9 <> h.sensor_9)::BIGINT AS changed,
  avg(f.sensor_9 - h.sensor_9) FILTER (WHERE f.sensor_9 IS NOT NULL AND NOT isnan(f.sensor_9) AND h.sensor_9 IS NOT NULL AND NOT isnan(h.sensor_9)) AS mean_delta, avg(abs(f.sensor_9 - h.sensor_9)) FILTER (WHERE f.sensor_9 IS NOT NULL AND NOT isnan(f.sensor_9) AND h.sensor_9 IS NOT NULL AND NOT isnan(h.sensor_9)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 4) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
UNION ALL
SELECT 5 AS fault_label, 'sensor_11' AS sensor, count(*) FILTER (WHERE f.sensor_11 IS NOT NULL AND NOT isnan(f.sensor_11) AND h.sensor_11 IS NOT NULL AND NOT isnan(h.sensor_11))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_11 IS NOT NULL AND NOT isnan(f.sensor_11) AND h.sensor_11 IS NOT NULL AND NOT isnan(h.sensor_11) AND f.sensor_11 <> h.sensor_11)::BIGINT AS changed,
  avg(f.sensor_11 - h.sensor_11) FILTER (WHERE f.sensor_11 IS NOT NULL AND NOT isnan(f.sensor_11) AND h.sensor_11 IS NOT NULL AND NOT isnan(h.sensor_11)) AS mean_delta, avg(abs(f.sensor_11 - h.sensor_11)) FILTER (WHERE f.sensor_11 IS NOT NULL AND NOT isnan(f.sensor_11) AND h.sensor_11 IS NOT NULL AND NOT isnan(h.sensor_11)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 5) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
UNION ALL
SELECT 5 AS fault_label, 'sensor_12' AS sensor, count(*) FILTER (WHERE f.sensor_12 IS NOT NULL AND NOT isnan(f.sensor_12) AND h.sensor_12 IS NOT NULL AND NOT isnan(h.sensor_12))::BIGINT AS pairs,
  count(*) FILTER (WHERE f.sensor_12 IS NOT NULL AND NOT isnan(f.sensor_12) AND h.sensor_12 IS NOT NULL AND NOT isnan(h.sensor_12) AND f.sensor_12 <> h.sensor_12)::BIGINT AS changed,
  avg(f.sensor_12 - h.sensor_12) FILTER (WHERE f.sensor_12 IS NOT NULL AND NOT isnan(f.sensor_12) AND h.sensor_12 IS NOT NULL AND NOT isnan(h.sensor_12)) AS mean_delta, avg(abs(f.sensor_12 - h.sensor_12)) FILTER (WHERE f.sensor_12 IS NOT NULL AND NOT isnan(f.sensor_12) AND h.sensor_12 IS NOT NULL AND NOT isnan(h.sensor_12)) AS mean_abs_delta
FROM (SELECT * FROM d WHERE fault_label = 5) f JOIN (SELECT * FROM d WHERE fault_label = 0) h
  ON f.engine_id IS NOT DISTINCT FROM h.engine_id AND f.cycle = h.cycle
