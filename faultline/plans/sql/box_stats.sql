-- Exact box-plot numbers of the score per label.
WITH s AS (SELECT fault_label, anomaly_score AS v FROM fault_dataset WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)),
q AS (SELECT fault_label, count(*)::BIGINT AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM s GROUP BY fault_label),
w AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT w.fault_label, c.fault_type, w.n, w.q1, w.median, w.q3,
  least(w.q1, (SELECT min(v) FROM s WHERE s.fault_label = w.fault_label AND v >= w.lf)) AS lower_whisker,
  greatest(w.q3, (SELECT max(v) FROM s WHERE s.fault_label = w.fault_label AND v <= w.hf)) AS upper_whisker,
  (SELECT count(*) FROM s WHERE s.fault_label = w.fault_label AND (v < w.lf OR v > w.hf))::BIGINT AS outliers
FROM w LEFT JOIN fault_catalog c USING (fault_label)
