-- Rows per label, ranked by rows descending then label.
WITH g AS (SELECT fault_label, count(*)::BIGINT AS rows FROM fault_dataset GROUP BY fault_label)
SELECT fault_label, rows, (row_number() OVER (ORDER BY rows DESC, fault_label))::INT AS rank FROM g
