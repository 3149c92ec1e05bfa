-- Current telemetry of the engines the split puts in the test set (null-safe).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, cycle ORDER BY received_at DESC) AS rn FROM telemetry
  ) WHERE rn = 1
), ents AS (
  SELECT DISTINCT engine_id FROM fault_dataset
), drawn AS (
  SELECT engine_id, (('0x' || substr(md5('42|split|' || coalesce(engine_id::VARCHAR, '')), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS draw FROM ents
), ranked AS (
  SELECT engine_id, draw, row_number() OVER (ORDER BY draw, engine_id NULLS LAST) AS position, count(*) OVER () AS e FROM drawn
), sides AS (
  SELECT engine_id, CASE WHEN position <= floor(e::DOUBLE * (1 - 0.2)) THEN 'train' ELSE 'test' END AS split FROM ranked
)
SELECT c.* FROM cur c WHERE EXISTS (SELECT 1 FROM sides s WHERE s.split = 'test' AND s.engine_id IS NOT DISTINCT FROM c.engine_id)
