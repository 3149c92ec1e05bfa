-- Noise envelope sigma * (1 + 2 i / (n - 1)) of sensor_3.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), c AS (
  SELECT engine_id, cycle, row_number() OVER (PARTITION BY engine_id ORDER BY cycle) - 1 AS i, count(*) OVER (PARTITION BY engine_id) AS n,
    stddev_pop(CASE WHEN NOT isnan(sensor_3) THEN sensor_3 END) OVER (PARTITION BY engine_id) AS sd FROM cur
)
SELECT engine_id, cycle, sd * (1 + 2 * CASE WHEN n > 1 THEN i / (n - 1) ELSE 0 END) AS noise_scale FROM c
