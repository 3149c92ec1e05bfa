-- Distinct labelled rows that agree with the catalogue, class names trimmed and lower-cased.
WITH d AS (SELECT DISTINCT * FROM fault_dataset),
n AS (SELECT d.* REPLACE (lower(regexp_replace(d.fault_type, '^\s+|\s+$', '', 'g')) AS fault_type) FROM d)
SELECT n.* FROM n JOIN fault_catalog c ON c.fault_label = n.fault_label AND c.fault_type = n.fault_type AND c.fault_target = n.fault_target
