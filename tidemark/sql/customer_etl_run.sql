WITH
-- include: customer_candidates
SELECT (SELECT count(*) FROM routed) AS staging_count,
       (SELECT count(*) FROM final_customers) AS final_count,
       (SELECT count(*) FROM rejected_records) AS rejected_count
