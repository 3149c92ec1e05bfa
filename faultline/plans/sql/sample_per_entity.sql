-- Per engine the k = max(1, floor(0.05 n)) positions with the smallest pick draw.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), pos AS (
  SELECT engine_id, cycle, row_number() OVER (PARTITION BY engine_id ORDER BY cycle) - 1 AS position,
    count(*) OVER (PARTITION BY engine_id) AS n FROM cur
), d AS (
  SELECT *, (('0x' || substr(md5('42|spike.pick|' || coalesce(engine_id::VARCHAR, '') || '|' || position::VARCHAR), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u FROM pos
), r AS (SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY u, position) AS rk FROM d)
SELECT engine_id, cycle, position::BIGINT AS position FROM r WHERE rk <= greatest(1, floor(0.05 * n))
