-- Missing cells (null, or NaN in doubles) per column of the labelled table.
SELECT 'engine_id' AS "column", 1 AS position, count(*) FILTER (WHERE (engine_id IS NULL))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'cycle' AS "column", 2 AS position, count(*) FILTER (WHERE (cycle IS NULL))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'op_setting_1' AS "column", 3 AS position, count(*) FILTER (WHERE (op_setting_1 IS NULL OR isnan(op_setting_1)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'op_setting_2' AS "column", 4 AS position, count(*) FILTER (WHERE (op_setting_2 IS NULL OR isnan(op_setting_2)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'op_setting_3' AS "column", 5 AS position, count(*) FILTER (WHERE (op_setting_3 IS NULL OR isnan(op_setting_3)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_1' AS "column", 6 AS position, count(*) FILTER (WHERE (sensor_1 IS NULL OR isnan(sensor_1)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_2' AS "column", 7 AS position, count(*) FILTER (WHERE (sensor_2 IS NULL OR isnan(sensor_2)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_3' AS "column", 8 AS position, count(*) FILTER (WHERE (sensor_3 IS NULL OR isnan(sensor_3)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_4' AS "column", 9 AS position, count(*) FILTER (WHERE (sensor_4 IS NULL OR isnan(sensor_4)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_5' AS "column", 10 AS position, count(*) FILTER (WHERE (sensor_5 IS NULL OR isnan(sensor_5)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_6' AS "column", 11 AS position, count(*) FILTER (WHERE (sensor_6 IS NULL OR isnan(sensor_6)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_7' AS "column", 12 AS position, count(*) FILTER (WHERE (sensor_7 IS NULL OR isnan(sensor_7)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_8' AS "column", 13 AS position, count(*) FILTER (WHERE (sensor_8 IS NULL OR isnan(sensor_8)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_9' AS "column", 14 AS position, count(*) FILTER (WHERE (sensor_9 IS NULL OR isnan(sensor_9)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_10' AS "column", 15 AS position, count(*) FILTER (WHERE (sensor_10 IS NULL OR isnan(sensor_10)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_11' AS "column", 16 AS position, count(*) FILTER (WHERE (sensor_11 IS NULL OR isnan(sensor_11)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_12' AS "column", 17 AS position, count(*) FILTER (WHERE (sensor_12 IS NULL OR isnan(sensor_12)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_13' AS "column", 18 AS position, count(*) FILTER (WHERE (sensor_13 IS NULL OR isnan(sensor_13)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_14' AS "column", 19 AS position, count(*) FILTER (WHERE (sensor_14 IS NULL OR isnan(sensor_14)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_15' AS "column", 20 AS position, count(*) FILTER (WHERE (sensor_15 IS NULL OR isnan(sensor_15)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_16' AS "column", 21 AS position, count(*) FILTER (WHERE (sensor_16 IS NULL OR isnan(sensor_16)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_17' AS "column", 22 AS position, count(*) FILTER (WHERE (sensor_17 IS NULL OR isnan(sensor_17)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_18' AS "column", 23 AS position, count(*) FILTER (WHERE (sensor_18 IS NULL OR isnan(sensor_18)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_19' AS "column", 24 AS position, count(*) FILTER (WHERE (sensor_19 IS NULL OR isnan(sensor_19)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_20' AS "column", 25 AS position, count(*) FILTER (WHERE (sensor_20 IS NULL OR isnan(sensor_20)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'sensor_21' AS "column", 26 AS position, count(*) FILTER (WHERE (sensor_21 IS NULL OR isnan(sensor_21)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'anomaly_score' AS "column", 27 AS position, count(*) FILTER (WHERE (anomaly_score IS NULL OR isnan(anomaly_score)))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'fault_label' AS "column", 28 AS position, count(*) FILTER (WHERE (fault_label IS NULL))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'fault_type' AS "column", 29 AS position, count(*) FILTER (WHERE (fault_type IS NULL))::BIGINT AS missing FROM fault_dataset
UNION ALL SELECT 'fault_target' AS "column", 30 AS position, count(*) FILTER (WHERE (fault_target IS NULL))::BIGINT AS missing FROM fault_dataset
