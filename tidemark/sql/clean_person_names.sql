WITH
-- include: customer_candidates
SELECT staging_id, first_name_clean, last_name_clean, full_name FROM enriched
