-- sensor_2 and sensor_7 limited to 90% .. 110% of the engine mean; missing cells kept.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), c AS (
  SELECT engine_id, cycle, sensor_2, sensor_7,
    avg(CASE WHEN NOT isnan(sensor_2) THEN sensor_2 END) OVER (PARTITION BY engine_id) AS m2,
    avg(CASE WHEN NOT isnan(sensor_7) THEN sensor_7 END) OVER (PARTITION BY engine_id) AS m7 FROM cur
)
SELECT engine_id, cycle,
  CASE WHEN sensor_2 IS NULL OR isnan(sensor_2) THEN sensor_2 ELSE least(greatest(sensor_2, 0.9 * m2), 1.1 * m2) END AS sensor_2,
  CASE WHEN sensor_7 IS NULL OR isnan(sensor_7) THEN sensor_7 ELSE least(greatest(sensor_7, 0.9 * m7), 1.1 * m7) END AS sensor_7
FROM c
