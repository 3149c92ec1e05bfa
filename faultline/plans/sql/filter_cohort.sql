-- Stored faulty rows (label above 0), repeats kept.
SELECT * FROM fault_dataset WHERE fault_label > 0
