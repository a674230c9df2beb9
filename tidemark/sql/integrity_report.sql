WITH
-- include: integrity_checks
, allv AS (SELECT table_name, rule_name, row_key, 'unique' AS check_kind FROM uniq
           UNION ALL SELECT table_name, rule_name, row_key, 'value' FROM vals
           UNION ALL SELECT table_name, rule_name, row_key, 'reference' FROM refs)
SELECT table_name, rule_name, check_kind, count(*) AS violations, min(row_key COLLATE "C") AS example_key
FROM allv GROUP BY ALL
