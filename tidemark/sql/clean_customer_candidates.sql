WITH
-- include: customer_candidates
SELECT staging_id AS source_staging_id, first_name_clean, last_name_clean, full_name, email, phone, age, age_group,
       customer_segment, city, country_code, order_date, product_id, quantity, unit_price, rn
FROM enriched
