SELECT
  count(*) FILTER (WHERE NOT regexp_full_match(coalesce(lower(trim(email_raw, ' ')), ''),
                                               '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')) AS invalid_email_count,
  count(*) FILTER (WHERE NOT regexp_full_match(regexp_replace(coalesce(phone_raw, ''), '[^0-9]', '', 'g'),
                                               '(90)?0?[0-9]{10}')) AS invalid_phone_count,
  count(*) FILTER (WHERE NOT regexp_full_match(coalesce(trim(order_date_raw, ' '), ''),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}')) AS inconsistent_date_count
FROM staging_customers
