-- Per feature: count, mean, population deviation (1 when constant or empty), min and max.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), long_ AS (
  SELECT * FROM (SELECT op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM cur) UNPIVOT INCLUDE NULLS (x FOR feature IN (op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21))
), g AS (
  SELECT feature, count(x) FILTER (WHERE NOT isnan(x))::BIGINT AS count, avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
    stddev_pop(x) FILTER (WHERE NOT isnan(x)) AS sd, min(x) FILTER (WHERE NOT isnan(x)) AS min, max(x) FILTER (WHERE NOT isnan(x)) AS max
  FROM long_ GROUP BY feature
), pos AS (SELECT * FROM (VALUES ('op_setting_1', 1), ('op_setting_2', 2), ('op_setting_3', 3), ('sensor_1', 4), ('sensor_2', 5), ('sensor_3', 6), ('sensor_4', 7), ('sensor_5', 8), ('sensor_6', 9), ('sensor_7', 10), ('sensor_8', 11), ('sensor_9', 12), ('sensor_10', 13), ('sensor_11', 14), ('sensor_12', 15), ('sensor_13', 16), ('sensor_14', 17), ('sensor_15', 18), ('sensor_16', 19), ('sensor_17', 20), ('sensor_18', 21), ('sensor_19', 22), ('sensor_20', 23), ('sensor_21', 24)) t(feature, position))
SELECT g.feature, pos.position::INT AS position, count, mean, CASE WHEN count = 0 OR min = max THEN 1.0 ELSE sd END AS scale, min, max
FROM g JOIN pos USING (feature)
