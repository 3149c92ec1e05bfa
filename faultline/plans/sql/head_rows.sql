-- The first five labelled rows by engine (nulls last), cycle and label.
SELECT * FROM fault_dataset ORDER BY engine_id NULLS LAST, cycle, fault_label LIMIT 5
