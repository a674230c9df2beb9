SELECT 'city' AS column_name, count(*) FILTER (WHERE coalesce(trim(city_raw, ' '), '') = '') AS null_count FROM staging_customers
UNION ALL SELECT 'email', count(*) FILTER (WHERE coalesce(trim(email_raw, ' '), '') = '') FROM staging_customers
UNION ALL SELECT 'first_name', count(*) FILTER (WHERE coalesce(trim(first_name_raw, ' '), '') = '') FROM staging_customers
UNION ALL SELECT 'last_name', count(*) FILTER (WHERE coalesce(trim(last_name_raw, ' '), '') = '') FROM staging_customers
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE coalesce(trim(order_date_raw, ' '), '') = '') FROM staging_customers
UNION ALL SELECT 'phone', count(*) FILTER (WHERE coalesce(trim(phone_raw, ' '), '') = '') FROM staging_customers
