-- Label-0 rows against current telemetry as exact multisets of the 26 columns.
WITH cur AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn
  FROM telemetry
) WHERE rn = 1
), h AS (SELECT engine_id, cycle, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM fault_dataset WHERE fault_label = 0),
s AS (SELECT engine_id, cycle, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM cur),
c AS (
  SELECT (SELECT count(*) FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM h))::BIGINT AS only_in_source,
    (SELECT count(*) FROM (SELECT * FROM h EXCEPT ALL SELECT * FROM s))::BIGINT AS only_in_healthy
)
SELECT only_in_source, only_in_healthy, only_in_source = 0 AND only_in_healthy = 0 AS passed FROM c
