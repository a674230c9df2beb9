WITH
-- include: customer_candidates
, per AS (SELECT source_file, reject_reason, count(*) AS n FROM routed GROUP BY ALL),
top AS (SELECT source_file, arg_min(reject_reason, (-n, reject_reason)) AS top_reason
        FROM per WHERE reject_reason IS NOT NULL GROUP BY source_file),
tot AS (SELECT source_file, sum(n) AS row_count, sum(n) FILTER (WHERE reject_reason IS NULL) AS accepted,
               sum(n) FILTER (WHERE reject_reason IS NOT NULL) AS rejected FROM per GROUP BY source_file)
SELECT t.source_file, CAST(row_count AS BIGINT) AS row_count, CAST(coalesce(accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(rejected, 0) AS BIGINT) AS rejected,
       CAST((20000 * coalesce(rejected, 0) + row_count) // (2 * row_count) AS DECIMAL(18,0)) / 100 AS reject_percent,
       top_reason
FROM tot t LEFT JOIN top p ON t.source_file IS NOT DISTINCT FROM p.source_file
