-- Stored rows and column counts of the five domain tables.
SELECT 'telemetry' AS "table", (SELECT count(*) FROM telemetry)::BIGINT AS rows, 28 AS columns
UNION ALL SELECT 'fault_dataset', (SELECT count(*) FROM fault_dataset), 30
UNION ALL SELECT 'raw_lines', (SELECT count(*) FROM raw_lines), 3
UNION ALL SELECT 'csv_lines', (SELECT count(*) FROM csv_lines), 3
UNION ALL SELECT 'fault_catalog', (SELECT count(*) FROM fault_catalog), 4
