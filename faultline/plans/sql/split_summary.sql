-- Engines and stored rows on each side of the split.
WITH ents AS (
  SELECT DISTINCT engine_id FROM fault_dataset
), drawn AS (
  SELECT engine_id, (('0x' || substr(md5('42|split|' || coalesce(engine_id::VARCHAR, '')), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS draw FROM ents
), ranked AS (
  SELECT engine_id, draw, row_number() OVER (ORDER BY draw, engine_id NULLS LAST) AS position, count(*) OVER () AS e FROM drawn
), sides AS (
  SELECT engine_id, CASE WHEN position <= floor(e::DOUBLE * (1 - 0.2)) THEN 'train' ELSE 'test' END AS split FROM ranked
), rows_ AS (
  SELECT s.split, f.engine_id FROM fault_dataset f JOIN sides s ON f.engine_id IS NOT DISTINCT FROM s.engine_id
), agg AS (
  SELECT split, count(DISTINCT coalesce(engine_id::VARCHAR, ''))::BIGINT AS engines, count(*)::BIGINT AS rows FROM rows_ GROUP BY split
)
SELECT b.split, coalesce(agg.engines, 0)::BIGINT AS engines, coalesce(agg.rows, 0)::BIGINT AS rows
FROM (VALUES ('train'), ('test')) b(split) LEFT JOIN agg USING (split)
