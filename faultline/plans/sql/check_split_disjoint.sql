-- Sides share no engine and hold every input row once.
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
), per AS (
  SELECT coalesce(engine_id::VARCHAR, '') AS e, max(split = 'train')::INT AS tr, max(split = 'test')::INT AS te, count(*) AS n FROM rows_ GROUP BY 1
)
SELECT sum(tr)::BIGINT AS train_engines, sum(te)::BIGINT AS test_engines, count(*) FILTER (WHERE tr = 1 AND te = 1)::BIGINT AS shared_engines,
  (SELECT count(*) FROM fault_dataset)::BIGINT AS rows_in, sum(n)::BIGINT AS rows_out,
  count(*) FILTER (WHERE tr = 1 AND te = 1) = 0 AND sum(n) = (SELECT count(*) FROM fault_dataset) AS passed
FROM per
