WITH
-- include: customer_candidates
SELECT staging_id, email FROM enriched
