-- Exact median score of healthy rows and of all faulty rows pooled.
SELECT median(anomaly_score) FILTER (WHERE fault_label = 0 AND anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)) AS healthy_median,
  median(anomaly_score) FILTER (WHERE fault_label > 0 AND anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)) AS faulty_median FROM fault_dataset
