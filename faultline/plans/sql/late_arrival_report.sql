-- Per UTC day of measurement: readings, late readings (over six hours), share and largest delay.
WITH d AS (SELECT CAST(measured_at AS DATE) AS day, (epoch_us(received_at) - epoch_us(measured_at)) / 1e6 AS delay FROM telemetry)
SELECT day, count(*)::BIGINT AS readings, count(*) FILTER (WHERE delay > 21600)::BIGINT AS late,
  count(*) FILTER (WHERE delay > 21600) / count(*) AS share, max(delay) AS max_delay_seconds FROM d GROUP BY day
