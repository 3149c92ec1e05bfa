-- Per later month and feature: the greatest gap between its and the first month's cumulative shares.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), long_ AS (
  SELECT month, feature, x FROM (SELECT date_trunc('month', measured_at)::DATE AS month, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM cur)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21))
), pairs AS (
  SELECT b.month, b.feature, a.x, a.month = b.month AS own
  FROM (SELECT DISTINCT month, feature FROM long_) b JOIN long_ a ON a.feature = b.feature AND (a.month = b.month OR a.month = (SELECT min(month) FROM long_))
  WHERE b.month > (SELECT min(month) FROM long_)
), counts AS (
  SELECT month, feature, x, count(*) FILTER (WHERE own) AS here, count(*) FILTER (WHERE NOT own) AS base FROM pairs WHERE NOT isnan(x) GROUP BY ALL
), shares AS (
  SELECT month, feature, here, sum(here) OVER upto / nullif(sum(here) OVER whole, 0) AS p, sum(base) OVER upto / nullif(sum(base) OVER whole, 0) AS q
  FROM counts WINDOW upto AS (PARTITION BY month, feature ORDER BY x), whole AS (PARTITION BY month, feature)
)
SELECT k.month, k.feature, coalesce(sum(here), 0)::BIGINT AS readings, max(abs(p - q)) AS distance
FROM (SELECT DISTINCT month, feature FROM pairs) k LEFT JOIN shares s USING (month, feature) GROUP BY k.month, k.feature
