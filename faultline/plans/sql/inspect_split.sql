-- Row and column counts of the whole table and of each side.
WITH ents AS (
  SELECT DISTINCT engine_id FROM fault_dataset
), drawn AS (
  SELECT engine_id, (('0x' || substr(md5('42|split|' || coalesce(engine_id::VARCHAR, '')), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS draw FROM ents
), ranked AS (
  SELECT engine_id, draw, row_number() OVER (ORDER BY draw, engine_id NULLS LAST) AS position, count(*) OVER () AS e FROM drawn
), sides AS (
  SELECT engine_id, CASE WHEN position <= floor(e::DOUBLE * (1 - 0.2)) THEN 'train' ELSE 'test' END AS split FROM ranked
), rows_ AS (
  SELECT s.split FROM fault_dataset f JOIN sides s ON f.engine_id IS NOT DISTINCT FROM s.engine_id
)
SELECT 'all' AS "table", count(*)::BIGINT AS rows, 30 AS columns FROM fault_dataset
UNION ALL
SELECT b.t, (SELECT count(*) FROM rows_ WHERE split = b.t)::BIGINT, 30 FROM (VALUES ('train'), ('test')) b(t)
