WITH
-- include: customer_candidates
, c AS (SELECT (SELECT count(*) FROM routed) AS s, (SELECT count(*) FROM final_customers) AS f,
               (SELECT count(*) FROM rejected_records) AS r)
SELECT 'staging' AS category, s AS row_count,
       CASE WHEN s > 0 THEN CAST((20000 * s + s) // (2 * s) AS DECIMAL(18,0)) / 100 END AS ratio_percent FROM c
UNION ALL
SELECT 'final', f, CASE WHEN s > 0 THEN CAST((20000 * f + s) // (2 * s) AS DECIMAL(18,0)) / 100 END FROM c
UNION ALL
SELECT 'rejected', r, CASE WHEN s > 0 THEN CAST((20000 * r + s) // (2 * s) AS DECIMAL(18,0)) / 100 END FROM c
