-- Every catalogue label present with equal row counts and no label outside the catalogue.
WITH g AS (SELECT fault_label, count(*) AS n FROM fault_dataset GROUP BY fault_label),
cat AS (SELECT fault_label FROM fault_catalog),
miss AS (SELECT list(fault_label ORDER BY fault_label) AS l FROM cat WHERE fault_label NOT IN (SELECT fault_label FROM g))
SELECT (SELECT count(*) FROM g)::INT AS labels, (SELECT min(n) FROM g)::BIGINT AS min_rows, (SELECT max(n) FROM g)::BIGINT AS max_rows,
  coalesce((SELECT l FROM miss), []::INT[]) AS missing_labels,
  coalesce((SELECT l FROM miss), []::INT[]) = []::INT[] AND (SELECT min(n) = max(n) FROM g) IS TRUE
    AND (SELECT count(*) FROM g WHERE fault_label NOT IN (SELECT fault_label FROM cat)) = 0 AS passed
