-- The ten engines with the highest mean healthy score.
WITH d AS (SELECT DISTINCT * FROM fault_dataset),
g AS (SELECT engine_id, avg(anomaly_score) AS mean_score, count(*)::BIGINT AS rows FROM d WHERE fault_label = 0 AND anomaly_score IS NOT NULL GROUP BY engine_id)
SELECT (row_number() OVER (ORDER BY mean_score DESC, engine_id NULLS LAST))::INT AS rank, engine_id, mean_score, rows
FROM g ORDER BY mean_score DESC, engine_id NULLS LAST LIMIT 10
