-- Exact AUC of each faulty label against healthy rows (ties count one half).
WITH d AS (SELECT DISTINCT * FROM fault_dataset),
s AS (SELECT fault_label, anomaly_score AS v FROM d WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)),
h AS (SELECT v FROM s WHERE fault_label = 0),
f AS (SELECT fault_label, v, count(*) AS m FROM s WHERE fault_label > 0 GROUP BY ALL),
w AS (SELECT f.fault_label, f.m, (SELECT count(*) FROM h WHERE h.v < f.v) AS lt, (SELECT count(*) FROM h WHERE h.v = f.v) AS eq FROM f)
SELECT fault_label,
  CASE WHEN (SELECT count(*) FROM h) > 0 THEN sum(m * (lt + 0.5 * eq)) / (sum(m) * (SELECT count(*) FROM h)) END AS auc,
  sum(m)::BIGINT AS faulty, (SELECT count(*) FROM h)::BIGINT AS healthy
FROM w GROUP BY fault_label
