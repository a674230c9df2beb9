WITH
-- include: customer_candidates
, c AS (SELECT (SELECT count(*) FROM routed) AS s, (SELECT count(*) FROM final_customers) AS f)
SELECT f AS final_clean_rows,
       CASE WHEN s > 0 THEN CAST((20000 * f + s) // (2 * s) AS DECIMAL(18,0)) / 100 END AS clean_data_percent FROM c
