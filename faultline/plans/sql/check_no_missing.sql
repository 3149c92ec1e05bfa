-- Missing cells over all columns and rows with any.
WITH m AS (SELECT (engine_id IS NULL)::INT + (cycle IS NULL)::INT + (op_setting_1 IS NULL OR isnan(op_setting_1))::INT + (op_setting_2 IS NULL OR isnan(op_setting_2))::INT + (op_setting_3 IS NULL OR isnan(op_setting_3))::INT + (sensor_1 IS NULL OR isnan(sensor_1))::INT + (sensor_2 IS NULL OR isnan(sensor_2))::INT + (sensor_3 IS NULL OR isnan(sensor_3))::INT + (sensor_4 IS NULL OR isnan(sensor_4))::INT + (sensor_5 IS NULL OR isnan(sensor_5))::INT + (sensor_6 IS NULL OR isnan(sensor_6))::INT + (sensor_7 IS NULL OR isnan(sensor_7))::INT + (sensor_8 IS NULL OR isnan(sensor_8))::INT + (sensor_9 IS NULL OR isnan(sensor_9))::INT + (sensor_10 IS NULL OR isnan(sensor_10))::INT + (sensor_11 IS NULL OR isnan(sensor_11))::INT + (sensor_12 IS NULL OR isnan(sensor_12))::INT + (sensor_13 IS NULL OR isnan(sensor_13))::INT + (sensor_14 IS NULL OR isnan(sensor_14))::INT + (sensor_15 IS NULL OR isnan(sensor_15))::INT + (sensor_16 IS NULL OR isnan(sensor_16))::INT + (sensor_17 IS NULL OR isnan(sensor_17))::INT + (sensor_18 IS NULL OR isnan(sensor_18))::INT + (sensor_19 IS NULL OR isnan(sensor_19))::INT + (sensor_20 IS NULL OR isnan(sensor_20))::INT + (sensor_21 IS NULL OR isnan(sensor_21))::INT + (anomaly_score IS NULL OR isnan(anomaly_score))::INT + (fault_label IS NULL)::INT + (fault_type IS NULL)::INT + (fault_target IS NULL)::INT AS k FROM fault_dataset)
SELECT coalesce(sum(k), 0)::BIGINT AS missing_cells, count(*) FILTER (WHERE k > 0)::BIGINT AS rows_with_missing, coalesce(sum(k), 0) = 0 AS passed FROM m
