SELECT
  CAST(sum(CASE WHEN age_raw IS NOT NULL AND (NOT regexp_full_match(age_raw, '-?[0-9]+')
             OR TRY_CAST(age_raw AS INTEGER) IS NULL OR TRY_CAST(age_raw AS INTEGER) NOT BETWEEN 0 AND 120)
           THEN 1 ELSE 0 END) AS BIGINT) AS invalid_age_count,
  CAST(sum(CASE WHEN unit_price_raw IS NOT NULL AND (NOT regexp_full_match(unit_price_raw, '-?[0-9]+(\.[0-9]+)?')
             OR TRY_CAST(unit_price_raw AS DECIMAL(38,6)) < 0) THEN 1 ELSE 0 END) AS BIGINT) AS invalid_price_count,
  CAST(sum(CASE WHEN quantity_raw IS NOT NULL AND (NOT regexp_full_match(quantity_raw, '[0-9]+')
             OR TRY_CAST(quantity_raw AS INTEGER) IS NULL OR TRY_CAST(quantity_raw AS INTEGER) <= 0)
           THEN 1 ELSE 0 END) AS BIGINT) AS invalid_quantity_count
FROM staging_customers
