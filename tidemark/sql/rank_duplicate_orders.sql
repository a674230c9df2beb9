WITH
-- include: customer_candidates
SELECT staging_id, email, phone, rn FROM enriched
