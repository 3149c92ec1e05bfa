-- Rows per (label, floor(score / 0.05)) over distinct rows.
WITH d AS (SELECT DISTINCT * FROM fault_dataset)
SELECT fault_label, floor(anomaly_score / 0.05)::BIGINT AS bin, floor(anomaly_score / 0.05) * 0.05 AS lower, count(*)::BIGINT AS rows
FROM d WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score) GROUP BY 1, 2, 3
