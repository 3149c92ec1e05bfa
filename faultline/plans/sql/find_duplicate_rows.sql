-- Labelled keys stored more than once and whether all copies are identical.
WITH g AS (
  SELECT fault_label, engine_id, cycle, count(*)::BIGINT AS copies,
    count(DISTINCT (engine_id, cycle, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21, anomaly_score, fault_label, fault_type, fault_target)) AS variants
  FROM fault_dataset GROUP BY fault_label, engine_id, cycle
)
SELECT fault_label, engine_id, cycle, copies, variants = 1 AS identical FROM g WHERE copies > 1
