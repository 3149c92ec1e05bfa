-- The train score that parts faulty from healthy rows best, and what it flags per side and label.
WITH ents AS (
  SELECT DISTINCT engine_id FROM fault_dataset
), drawn AS (
  SELECT engine_id, (('0x' || substr(md5('42|split|' || coalesce(engine_id::VARCHAR, '')), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS draw FROM ents
), ranked AS (
  SELECT engine_id, draw, row_number() OVER (ORDER BY draw, engine_id NULLS LAST) AS position, count(*) OVER () AS e FROM drawn
), sides AS (
  SELECT engine_id, CASE WHEN position <= floor(e::DOUBLE * (1 - 0.2)) THEN 'train' ELSE 'test' END AS split FROM ranked
), rows_ AS (
  SELECT s.split, f.fault_label, f.anomaly_score AS score FROM (SELECT DISTINCT * FROM fault_dataset) f
  JOIN sides s ON f.engine_id IS NOT DISTINCT FROM s.engine_id WHERE f.anomaly_score IS NOT NULL AND NOT isnan(f.anomaly_score)
), reach AS (
  SELECT score, sum(count(*) FILTER (WHERE fault_label > 0)) OVER down AS faulty, sum(count(*) FILTER (WHERE fault_label = 0)) OVER down AS healthy
  FROM rows_ WHERE split = 'train' GROUP BY score WINDOW down AS (ORDER BY score DESC)
), best AS (
  SELECT score FROM reach ORDER BY faulty * (SELECT max(healthy) FROM reach) - healthy * (SELECT max(faulty) FROM reach) DESC, score DESC LIMIT 1
)
SELECT split, fault_label, (SELECT score FROM best) AS threshold, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE score >= (SELECT score FROM best))::BIGINT AS flagged, flagged / rows AS rate
FROM rows_ GROUP BY split, fault_label
