WITH
-- include: integrity_checks
SELECT * FROM refs
