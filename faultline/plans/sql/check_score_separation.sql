-- The faulty median is strictly above the healthy median.
WITH m AS (SELECT median(anomaly_score) FILTER (WHERE fault_label = 0 AND anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)) AS healthy_median,
  median(anomaly_score) FILTER (WHERE fault_label > 0 AND anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)) AS faulty_median FROM fault_dataset)
SELECT healthy_median, faulty_median, coalesce(faulty_median > healthy_median, false) AS passed FROM m
