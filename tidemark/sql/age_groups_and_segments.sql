WITH
-- include: customer_candidates
SELECT staging_id, age_group, customer_segment FROM enriched
