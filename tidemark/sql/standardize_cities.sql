WITH
-- include: customer_candidates
SELECT staging_id, city, country_code FROM enriched
