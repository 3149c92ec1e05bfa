-- Every gap between consecutive cycles of an engine.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), p AS (SELECT engine_id, cycle, lag(cycle) OVER (PARTITION BY engine_id ORDER BY cycle) AS prev FROM cur)
SELECT engine_id, prev AS after_cycle, cycle AS before_cycle, (cycle - prev - 1)::BIGINT AS missing FROM p WHERE cycle - prev > 1
