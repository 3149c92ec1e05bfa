-- Distinct labelled rows' features as z-scores from current-telemetry statistics.
WITH cur AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn
  FROM telemetry
) WHERE rn = 1
), p AS (SELECT avg(CASE WHEN NOT isnan(op_setting_1) THEN op_setting_1 END) AS op_setting_1_m, CASE WHEN count(CASE WHEN NOT isnan(op_setting_1) THEN op_setting_1 END) = 0 OR min(CASE WHEN NOT isnan(op_setting_1) THEN op_setting_1 END) = max(CASE WHEN NOT isnan(op_setting_1) THEN op_setting_1 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(op_setting_1) THEN op_setting_1 END) END AS op_setting_1_s, avg(CASE WHEN NOT isnan(op_setting_2) THEN op_setting_2 END) AS op_setting_2_m, CASE WHEN count(CASE WHEN NOT isnan(op_setting_2) THEN op_setting_2 END) = 0 OR min(CASE WHEN NOT isnan(op_setting_2) THEN op_setting_2 END) = max(CASE WHEN NOT isnan(op_setting_2) THEN op_setting_2 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(op_setting_2) THEN op_setting_2 END) END AS op_setting_2_s, avg(CASE WHEN NOT isnan(op_setting_3) THEN op_setting_3 END) AS op_setting_3_m, CASE WHEN count(CASE WHEN NOT isnan(op_setting_3) THEN op_setting_3 END) = 0 OR min(CASE WHEN NOT isnan(op_setting_3) THEN op_setting_3 END) = max(CASE WHEN NOT isnan(op_setting_3) THEN op_setting_3 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(op_setting_3) THEN op_setting_3 END) END AS op_setting_3_s, avg(CASE WHEN NOT isnan(sensor_1) THEN sensor_1 END) AS sensor_1_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_1) THEN sensor_1 END) = 0 OR min(CASE WHEN NOT isnan(sensor_1) THEN sensor_1 END) = max(CASE WHEN NOT isnan(sensor_1) THEN sensor_1 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_1) THEN sensor_1 END) END AS sensor_1_s, avg(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) AS sensor_2_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) = 0 OR min(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) = max(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) END AS sensor_2_s, avg(CASE WHEN NOT isnan(sensor_3) THEN sensor_3 END) AS sensor_3_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_3) THEN sensor_3 END) = 0 OR min(CASE WHEN NOT isnan(sensor_3) THEN sensor_3 END) = max(CASE WHEN NOT isnan(sensor_3) THEN sensor_3 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_3) THEN sensor_3 END) END AS sensor_3_s, avg(CASE WHEN NOT isnan(sensor_4) THEN sensor_4 END) AS sensor_4_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_4) THEN sensor_4 END) = 0 OR min(CASE WHEN NOT isnan(sensor_4) THEN sensor_4 END) = max(CASE WHEN NOT isnan(sensor_4) THEN sensor_4 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_4) THEN sensor_4 END) END AS sensor_4_s, avg(CASE WHEN NOT isnan(sensor_5) THEN sensor_5 END) AS sensor_5_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_5) THEN sensor_5 END) = 0 OR min(CASE WHEN NOT isnan(sensor_5) THEN sensor_5 END) = max(CASE WHEN NOT isnan(sensor_5) THEN sensor_5 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_5) THEN sensor_5 END) END AS sensor_5_s, avg(CASE WHEN NOT isnan(sensor_6) THEN sensor_6 END) AS sensor_6_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_6) THEN sensor_6 END) = 0 OR min(CASE WHEN NOT isnan(sensor_6) THEN sensor_6 END) = max(CASE WHEN NOT isnan(sensor_6) THEN sensor_6 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_6) THEN sensor_6 END) END AS sensor_6_s, avg(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) AS sensor_7_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) = 0 OR min(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) = max(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) END AS sensor_7_s, avg(CASE WHEN NOT isnan(sensor_8) THEN sensor_8 END) AS sensor_8_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_8) THEN sensor_8 END) = 0 OR min(CASE WHEN NOT isnan(sensor_8) THEN sensor_8 END) = max(CASE WHEN NOT isnan(sensor_8) THEN sensor_8 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_8) THEN sensor_8 END) END AS sensor_8_s, avg(CASE WHEN NOT isnan(sensor_9) THEN sensor_9 END) AS sensor_9_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_9) THEN sensor_9 END) = 0 OR min(CASE WHEN NOT isnan(sensor_9) THEN sensor_9 END) = max(CASE WHEN NOT isnan(sensor_9) THEN sensor_9 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_9) THEN sensor_9 END) END AS sensor_9_s, avg(CASE WHEN NOT isnan(sensor_10) THEN sensor_10 END) AS sensor_10_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_10) THEN sensor_10 END) = 0 OR min(CASE WHEN NOT isnan(sensor_10) THEN sensor_10 END) = max(CASE WHEN NOT isnan(sensor_10) THEN sensor_10 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_10) THEN sensor_10 END) END AS sensor_10_s, avg(CASE WHEN NOT isnan(sensor_11) THEN sensor_11 END) AS sensor_11_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_11) THEN sensor_11 END) = 0 OR min(CASE WHEN NOT isnan(sensor_11) THEN sensor_11 END) = max(CASE WHEN NOT isnan(sensor_11) THEN sensor_11 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_11) THEN sensor_11 END) END AS sensor_11_s, avg(CASE WHEN NOT isnan(sensor_12) THEN sensor_12 END) AS sensor_12_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_12) THEN sensor_12 END) = 0 OR min(CASE WHEN NOT isnan(sensor_12) THEN sensor_12 END) = max(CASE WHEN NOT isnan(sensor_12) THEN sensor_12 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_12) THEN sensor_12 END) END AS sensor_12_s, avg(CASE WHEN NOT isnan(sensor_13) THEN sensor_13 END) AS sensor_13_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_13) THEN sensor_13 END) = 0 OR min(CASE WHEN NOT isnan(sensor_13) THEN sensor_13 END) = max(CASE WHEN NOT isnan(sensor_13) THEN sensor_13 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_13) THEN sensor_13 END) END AS sensor_13_s, avg(CASE WHEN NOT isnan(sensor_14) THEN sensor_14 END) AS sensor_14_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_14) THEN sensor_14 END) = 0 OR min(CASE WHEN NOT isnan(sensor_14) THEN sensor_14 END) = max(CASE WHEN NOT isnan(sensor_14) THEN sensor_14 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_14) THEN sensor_14 END) END AS sensor_14_s, avg(CASE WHEN NOT isnan(sensor_15) THEN sensor_15 END) AS sensor_15_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_15) THEN sensor_15 END) = 0 OR min(CASE WHEN NOT isnan(sensor_15) THEN sensor_15 END) = max(CASE WHEN NOT isnan(sensor_15) THEN sensor_15 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_15) THEN sensor_15 END) END AS sensor_15_s, avg(CASE WHEN NOT isnan(sensor_16) THEN sensor_16 END) AS sensor_16_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_16) THEN sensor_16 END) = 0 OR min(CASE WHEN NOT isnan(sensor_16) THEN sensor_16 END) = max(CASE WHEN NOT isnan(sensor_16) THEN sensor_16 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_16) THEN sensor_16 END) END AS sensor_16_s, avg(CASE WHEN NOT isnan(sensor_17) THEN sensor_17 END) AS sensor_17_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_17) THEN sensor_17 END) = 0 OR min(CASE WHEN NOT isnan(sensor_17) THEN sensor_17 END) = max(CASE WHEN NOT isnan(sensor_17) THEN sensor_17 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_17) THEN sensor_17 END) END AS sensor_17_s, avg(CASE WHEN NOT isnan(sensor_18) THEN sensor_18 END) AS sensor_18_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_18) THEN sensor_18 END) = 0 OR min(CASE WHEN NOT isnan(sensor_18) THEN sensor_18 END) = max(CASE WHEN NOT isnan(sensor_18) THEN sensor_18 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_18) THEN sensor_18 END) END AS sensor_18_s, avg(CASE WHEN NOT isnan(sensor_19) THEN sensor_19 END) AS sensor_19_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_19) THEN sensor_19 END) = 0 OR min(CASE WHEN NOT isnan(sensor_19) THEN sensor_19 END) = max(CASE WHEN NOT isnan(sensor_19) THEN sensor_19 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_19) THEN sensor_19 END) END AS sensor_19_s, avg(CASE WHEN NOT isnan(sensor_20) THEN sensor_20 END) AS sensor_20_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_20) THEN sensor_20 END) = 0 OR min(CASE WHEN NOT isnan(sensor_20) THEN sensor_20 END) = max(CASE WHEN NOT isnan(sensor_20) THEN sensor_20 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_20) THEN sensor_20 END) END AS sensor_20_s, avg(CASE WHEN NOT isnan(sensor_21) THEN sensor_21 END) AS sensor_21_m, CASE WHEN count(CASE WHEN NOT isnan(sensor_21) THEN sensor_21 END) = 0 OR min(CASE WHEN NOT isnan(sensor_21) THEN sensor_21 END) = max(CASE WHEN NOT isnan(sensor_21) THEN sensor_21 END) THEN 1.0 ELSE stddev_pop(CASE WHEN NOT isnan(sensor_21) THEN sensor_21 END) END AS sensor_21_s FROM cur),
d AS (SELECT DISTINCT * FROM fault_dataset)
SELECT d.fault_label, d.engine_id, d.cycle, (d.op_setting_1 - p.op_setting_1_m) / p.op_setting_1_s AS op_setting_1, (d.op_setting_2 - p.op_setting_2_m) / p.op_setting_2_s AS op_setting_2, (d.op_setting_3 - p.op_setting_3_m) / p.op_setting_3_s AS op_setting_3, (d.sensor_1 - p.sensor_1_m) / p.sensor_1_s AS sensor_1, (d.sensor_2 - p.sensor_2_m) / p.sensor_2_s AS sensor_2, (d.sensor_3 - p.sensor_3_m) / p.sensor_3_s AS sensor_3, (d.sensor_4 - p.sensor_4_m) / p.sensor_4_s AS sensor_4, (d.sensor_5 - p.sensor_5_m) / p.sensor_5_s AS sensor_5, (d.sensor_6 - p.sensor_6_m) / p.sensor_6_s AS sensor_6, (d.sensor_7 - p.sensor_7_m) / p.sensor_7_s AS sensor_7, (d.sensor_8 - p.sensor_8_m) / p.sensor_8_s AS sensor_8, (d.sensor_9 - p.sensor_9_m) / p.sensor_9_s AS sensor_9, (d.sensor_10 - p.sensor_10_m) / p.sensor_10_s AS sensor_10, (d.sensor_11 - p.sensor_11_m) / p.sensor_11_s AS sensor_11, (d.sensor_12 - p.sensor_12_m) / p.sensor_12_s AS sensor_12, (d.sensor_13 - p.sensor_13_m) / p.sensor_13_s AS sensor_13, (d.sensor_14 - p.sensor_14_m) / p.sensor_14_s AS sensor_14, (d.sensor_15 - p.sensor_15_m) / p.sensor_15_s AS sensor_15, (d.sensor_16 - p.sensor_16_m) / p.sensor_16_s AS sensor_16, (d.sensor_17 - p.sensor_17_m) / p.sensor_17_s AS sensor_17, (d.sensor_18 - p.sensor_18_m) / p.sensor_18_s AS sensor_18, (d.sensor_19 - p.sensor_19_m) / p.sensor_19_s AS sensor_19, (d.sensor_20 - p.sensor_20_m) / p.sensor_20_s AS sensor_20, (d.sensor_21 - p.sensor_21_m) / p.sensor_21_s AS sensor_21 FROM d, p
