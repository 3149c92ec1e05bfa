-- The distinct engine ids of the labelled table (null is one).
SELECT DISTINCT engine_id FROM fault_dataset
