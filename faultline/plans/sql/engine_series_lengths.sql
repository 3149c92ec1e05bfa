-- Per engine: readings, cycle range, missing cycles and measured range.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
)
SELECT engine_id, count(*)::BIGINT AS rows, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
  (max(cycle) - min(cycle) + 1 - count(*))::BIGINT AS missing_cycles, min(measured_at) AS first_measured, max(measured_at) AS last_measured
FROM cur GROUP BY engine_id
