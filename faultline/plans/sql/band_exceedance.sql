-- Per sensor: non-missing readings and those outside 90% .. 110% of the engine mean.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), long_ AS (
  SELECT * FROM (SELECT engine_id, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM cur) UNPIVOT INCLUDE NULLS (x FOR sensor IN (sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21))
), m AS (
  SELECT sensor, x, avg(x) FILTER (WHERE NOT isnan(x)) OVER (PARTITION BY engine_id, sensor) AS mu FROM long_
)
SELECT sensor, count(*) FILTER (WHERE NOT isnan(x))::BIGINT AS readings,
  count(*) FILTER (WHERE NOT isnan(x) AND (x < least(0.9 * mu, 1.1 * mu) OR x > greatest(0.9 * mu, 1.1 * mu)))::BIGINT AS outside,
  CASE WHEN count(*) FILTER (WHERE NOT isnan(x)) > 0 THEN
    count(*) FILTER (WHERE NOT isnan(x) AND (x < least(0.9 * mu, 1.1 * mu) OR x > greatest(0.9 * mu, 1.1 * mu))) / count(*) FILTER (WHERE NOT isnan(x)) END AS share
FROM m GROUP BY sensor
