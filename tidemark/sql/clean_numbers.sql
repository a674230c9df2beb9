WITH
-- include: customer_candidates
SELECT staging_id, age, product_id, quantity, unit_price FROM enriched
