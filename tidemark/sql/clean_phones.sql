WITH
-- include: customer_candidates
SELECT staging_id, phone FROM enriched
