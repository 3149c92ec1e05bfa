-- Rows per (side, label) and their share of the side.
WITH ents AS (
  SELECT DISTINCT engine_id FROM fault_dataset
), drawn AS (
  SELECT engine_id, (('0x' || substr(md5('42|split|' || coalesce(engine_id::VARCHAR, '')), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS draw FROM ents
), ranked AS (
  SELECT engine_id, draw, row_number() OVER (ORDER BY draw, engine_id NULLS LAST) AS position, count(*) OVER () AS e FROM drawn
), sides AS (
  SELECT engine_id, CASE WHEN position <= floor(e::DOUBLE * (1 - 0.2)) THEN 'train' ELSE 'test' END AS split FROM ranked
), rows_ AS (
  SELECT s.split, f.fault_label FROM fault_dataset f JOIN sides s ON f.engine_id IS NOT DISTINCT FROM s.engine_id
), g AS (SELECT split, fault_label, count(*)::BIGINT AS rows FROM rows_ GROUP BY ALL)
SELECT split, fault_label, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM g
