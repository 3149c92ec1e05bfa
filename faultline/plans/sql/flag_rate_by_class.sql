-- Scored and flagged (positive) rows per label over distinct rows.
WITH d AS (SELECT DISTINCT * FROM fault_dataset)
SELECT fault_label, count(*) FILTER (WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score))::BIGINT AS scored, count(*) FILTER (WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score) AND anomaly_score > 0)::BIGINT AS flagged,
  CASE WHEN count(*) FILTER (WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)) > 0 THEN count(*) FILTER (WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score) AND anomaly_score > 0) / count(*) FILTER (WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)) END AS rate
FROM d GROUP BY fault_label
