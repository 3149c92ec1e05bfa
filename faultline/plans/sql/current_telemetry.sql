-- One row per (engine_id, cycle): the version with the latest received_at.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn
  FROM telemetry
) WHERE rn = 1
