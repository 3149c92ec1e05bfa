-- Distinct (label, type, target) with rows, and whether it equals the catalogue entry.
WITH g AS (SELECT fault_label, fault_type, fault_target, count(*)::BIGINT AS rows FROM fault_dataset GROUP BY ALL)
SELECT g.*, coalesce(g.fault_type = c.fault_type AND g.fault_target = c.fault_target, false) AS matches
FROM g LEFT JOIN fault_catalog c USING (fault_label)
