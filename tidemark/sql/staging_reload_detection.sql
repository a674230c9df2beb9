WITH r AS (
  SELECT staging_id,
    first_value(staging_id) OVER (PARTITION BY source_file, first_name_raw, last_name_raw, email_raw, phone_raw,
        age_raw, city_raw, country_raw, order_date_raw, product_id_raw, quantity_raw, unit_price_raw
        ORDER BY loaded_at ASC NULLS LAST, staging_id) AS first_staging_id
  FROM staging_customers)
SELECT staging_id, first_staging_id FROM r WHERE staging_id <> first_staging_id
