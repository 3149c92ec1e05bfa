-- Each sensor minus its engine mean over non-missing values.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
)
SELECT engine_id, cycle, sensor_1 - avg(CASE WHEN NOT isnan(sensor_1) THEN sensor_1 END) OVER (PARTITION BY engine_id) AS sensor_1, sensor_2 - avg(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) OVER (PARTITION BY engine_id) AS sensor_2, sensor_3 - avg(CASE WHEN NOT isnan(sensor_3) THEN sensor_3 END) OVER (PARTITION BY engine_id) AS sensor_3, sensor_4 - avg(CASE WHEN NOT isnan(sensor_4) THEN sensor_4 END) OVER (PARTITION BY engine_id) AS sensor_4, sensor_5 - avg(CASE WHEN NOT isnan(sensor_5) THEN sensor_5 END) OVER (PARTITION BY engine_id) AS sensor_5, sensor_6 - avg(CASE WHEN NOT isnan(sensor_6) THEN sensor_6 END) OVER (PARTITION BY engine_id) AS sensor_6, sensor_7 - avg(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) OVER (PARTITION BY engine_id) AS sensor_7, sensor_8 - avg(CASE WHEN NOT isnan(sensor_8) THEN sensor_8 END) OVER (PARTITION BY engine_id) AS sensor_8, sensor_9 - avg(CASE WHEN NOT isnan(sensor_9) THEN sensor_9 END) OVER (PARTITION BY engine_id) AS sensor_9, sensor_10 - avg(CASE WHEN NOT isnan(sensor_10) THEN sensor_10 END) OVER (PARTITION BY engine_id) AS sensor_10, sensor_11 - avg(CASE WHEN NOT isnan(sensor_11) THEN sensor_11 END) OVER (PARTITION BY engine_id) AS sensor_11, sensor_12 - avg(CASE WHEN NOT isnan(sensor_12) THEN sensor_12 END) OVER (PARTITION BY engine_id) AS sensor_12, sensor_13 - avg(CASE WHEN NOT isnan(sensor_13) THEN sensor_13 END) OVER (PARTITION BY engine_id) AS sensor_13, sensor_14 - avg(CASE WHEN NOT isnan(sensor_14) THEN sensor_14 END) OVER (PARTITION BY engine_id) AS sensor_14, sensor_15 - avg(CASE WHEN NOT isnan(sensor_15) THEN sensor_15 END) OVER (PARTITION BY engine_id) AS sensor_15, sensor_16 - avg(CASE WHEN NOT isnan(sensor_16) THEN sensor_16 END) OVER (PARTITION BY engine_id) AS sensor_16, sensor_17 - avg(CASE WHEN NOT isnan(sensor_17) THEN sensor_17 END) OVER (PARTITION BY engine_id) AS sensor_17, sensor_18 - avg(CASE WHEN NOT isnan(sensor_18) THEN sensor_18 END) OVER (PARTITION BY engine_id) AS sensor_18, sensor_19 - avg(CASE WHEN NOT isnan(sensor_19) THEN sensor_19 END) OVER (PARTITION BY engine_id) AS sensor_19, sensor_20 - avg(CASE WHEN NOT isnan(sensor_20) THEN sensor_20 END) OVER (PARTITION BY engine_id) AS sensor_20, sensor_21 - avg(CASE WHEN NOT isnan(sensor_21) THEN sensor_21 END) OVER (PARTITION BY engine_id) AS sensor_21
FROM cur
