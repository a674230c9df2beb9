WITH
-- include: customer_candidates
SELECT staging_id, order_date FROM enriched
