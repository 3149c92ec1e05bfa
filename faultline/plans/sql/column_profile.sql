-- Position, name, type and non-missing count of every labelled column.
SELECT 1 AS position, 'engine_id' AS "column", 'BIGINT' AS type, count(*) FILTER (WHERE NOT (engine_id IS NULL))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 2 AS position, 'cycle' AS "column", 'BIGINT' AS type, count(*) FILTER (WHERE NOT (cycle IS NULL))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 3 AS position, 'op_setting_1' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (op_setting_1 IS NULL OR isnan(op_setting_1)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 4 AS position, 'op_setting_2' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (op_setting_2 IS NULL OR isnan(op_setting_2)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 5 AS position, 'op_setting_3' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (op_setting_3 IS NULL OR isnan(op_setting_3)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 6 AS position, 'sensor_1' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_1 IS NULL OR isnan(sensor_1)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 7 AS position, 'sensor_2' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_2 IS NULL OR isnan(sensor_2)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 8 AS position, 'sensor_3' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_3 IS NULL OR isnan(sensor_3)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 9 AS position, 'sensor_4' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_4 IS NULL OR isnan(sensor_4)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 10 AS position, 'sensor_5' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_5 IS NULL OR isnan(sensor_5)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 11 AS position, 'sensor_6' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_6 IS NULL OR isnan(sensor_6)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 12 AS position, 'sensor_7' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_7 IS NULL OR isnan(sensor_7)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 13 AS position, 'sensor_8' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_8 IS NULL OR isnan(sensor_8)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 14 AS position, 'sensor_9' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_9 IS NULL OR isnan(sensor_9)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 15 AS position, 'sensor_10' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_10 IS NULL OR isnan(sensor_10)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 16 AS position, 'sensor_11' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_11 IS NULL OR isnan(sensor_11)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 17 AS position, 'sensor_12' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_12 IS NULL OR isnan(sensor_12)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 18 AS position, 'sensor_13' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_13 IS NULL OR isnan(sensor_13)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 19 AS position, 'sensor_14' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_14 IS NULL OR isnan(sensor_14)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 20 AS position, 'sensor_15' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_15 IS NULL OR isnan(sensor_15)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 21 AS position, 'sensor_16' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_16 IS NULL OR isnan(sensor_16)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 22 AS position, 'sensor_17' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_17 IS NULL OR isnan(sensor_17)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 23 AS position, 'sensor_18' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_18 IS NULL OR isnan(sensor_18)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 24 AS position, 'sensor_19' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_19 IS NULL OR isnan(sensor_19)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 25 AS position, 'sensor_20' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_20 IS NULL OR isnan(sensor_20)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 26 AS position, 'sensor_21' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (sensor_21 IS NULL OR isnan(sensor_21)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 27 AS position, 'anomaly_score' AS "column", 'DOUBLE' AS type, count(*) FILTER (WHERE NOT (anomaly_score IS NULL OR isnan(anomaly_score)))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 28 AS position, 'fault_label' AS "column", 'INT' AS type, count(*) FILTER (WHERE NOT (fault_label IS NULL))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 29 AS position, 'fault_type' AS "column", 'STRING' AS type, count(*) FILTER (WHERE NOT (fault_type IS NULL))::BIGINT AS non_missing FROM fault_dataset
UNION ALL SELECT 30 AS position, 'fault_target' AS "column", 'STRING' AS type, count(*) FILTER (WHERE NOT (fault_target IS NULL))::BIGINT AS non_missing FROM fault_dataset
