-- 0-based position by cycle within each engine, and the series length.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
)
SELECT engine_id, cycle,
  (row_number() OVER (PARTITION BY engine_id ORDER BY cycle) - 1)::BIGINT AS position,
  (count(*) OVER (PARTITION BY engine_id))::BIGINT AS n
FROM cur
