-- Cleaned, typed, enriched and ranked staging rows (one per staging row).
cleaned AS (
  SELECT s.*,
    nullif(trim(first_name_raw, ' '), '') AS fn_t,
    nullif(trim(last_name_raw, ' '), '') AS ln_t,
    CASE WHEN regexp_full_match(lower(trim(email_raw, ' ')), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
         THEN lower(trim(email_raw, ' ')) END AS email,
    regexp_replace(coalesce(phone_raw, ''), '[^0-9]', '', 'g') AS pd,
    trim(age_raw, ' ') AS age_t, trim(product_id_raw, ' ') AS pid_t, trim(quantity_raw, ' ') AS qty_t,
    trim(unit_price_raw, ' ') AS price_t, trim(order_date_raw, ' ') AS date_t,
    coalesce(nullif(trim(city_raw, ' '), ''), 'Bilinmiyor') AS city_t
  FROM staging_customers s
),
typed AS (
  SELECT c.*,
    CASE WHEN fn_t IS NULL THEN NULL ELSE list_aggregate(list_transform(
      regexp_extract_all(lower(fn_t), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
      lambda t: upper(substring(t, 1, 1)) || substring(t, 2)), 'string_agg', '') END AS first_name_clean,
    CASE WHEN ln_t IS NULL THEN NULL ELSE list_aggregate(list_transform(
      regexp_extract_all(lower(ln_t), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
      lambda t: upper(substring(t, 1, 1)) || substring(t, 2)), 'string_agg', '') END AS last_name_clean,
    CASE WHEN length(pd) = 12 AND starts_with(pd, '90') THEN '+' || pd
         WHEN length(pd) = 11 AND starts_with(pd, '0') THEN '+90' || substring(pd, 2)
         WHEN length(pd) = 10 THEN '+90' || pd END AS phone,
    CASE WHEN regexp_full_match(age_t, '[0-9]+') AND TRY_CAST(age_t AS INTEGER) BETWEEN 0 AND 120
         THEN TRY_CAST(age_t AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(pid_t, '[0-9]+') THEN TRY_CAST(pid_t AS INTEGER) END AS product_id,
    CASE WHEN regexp_full_match(qty_t, '[0-9]+') AND TRY_CAST(qty_t AS INTEGER) >= 1
         THEN TRY_CAST(qty_t AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(price_t, '[0-9]+(\.[0-9]+)?')
          AND round(TRY_CAST(price_t AS DECIMAL(38,6)), 2) <= 9999999999.99
         THEN CAST(round(TRY_CAST(price_t AS DECIMAL(38,6)), 2) AS DECIMAL(12,2)) END AS unit_price,
    CASE WHEN regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_t, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(date_t, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(date_t, '%d.%m.%Y') AS DATE)
    END AS order_date,
    lower(replace(city_t, 'İ', 'i' || chr(775))) AS city_key
  FROM cleaned c
),
enriched AS (
  SELECT t.*,
    concat_ws(' ', first_name_clean, last_name_clean) AS full_name,
    CASE WHEN age IS NULL THEN NULL WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
         WHEN age < 50 THEN '35-49' ELSE '50+' END AS age_group,
    CAST(quantity AS DECIMAL(38,2)) * unit_price AS amount,
    CASE WHEN quantity IS NULL OR unit_price IS NULL THEN NULL
         WHEN CAST(quantity AS DECIMAL(38,2)) * unit_price >= 1000 THEN 'Premium'
         WHEN CAST(quantity AS DECIMAL(38,2)) * unit_price >= 250 THEN 'Standart' ELSE 'Yeni' END AS customer_segment,
    coalesce(a.city_name, 'Bilinmiyor') AS city, coalesce(a.country_code, 'TR') AS country_code,
    row_number() OVER (PARTITION BY t.email, t.phone ORDER BY t.order_date DESC NULLS LAST, t.staging_id DESC) AS rn
  FROM typed t LEFT JOIN city_aliases a ON a.city_alias = t.city_key
),
routed AS (
  SELECT e.*,
    CASE WHEN first_name_clean IS NULL OR last_name_clean IS NULL THEN 'Eksik ad veya soyad'
         WHEN email IS NULL THEN 'Gecersiz veya eksik e-posta'
         WHEN phone IS NULL THEN 'Gecersiz veya eksik telefon'
         WHEN age IS NULL THEN 'Gecersiz yas'
         WHEN order_date IS NULL THEN 'Gecersiz tarih'
         WHEN product_id IS NULL THEN 'Gecersiz urun'
         WHEN quantity IS NULL THEN 'Gecersiz miktar'
         WHEN unit_price IS NULL THEN 'Gecersiz fiyat'
         WHEN rn > 1 THEN 'Duplicate kayit'
         WHEN amount > 9999999999.99 THEN 'Diger is kurali ihlali' END AS reject_reason
  FROM enriched e
),
final_customers AS (
  SELECT row_number() OVER (ORDER BY staging_id) AS customer_id, staging_id AS source_staging_id, full_name,
    email, phone, age, age_group, customer_segment, city, country_code, order_date, product_id, quantity,
    unit_price, CAST(amount AS DECIMAL(12,2)) AS total_amount
  FROM routed WHERE reject_reason IS NULL
),
rejected_records AS (
  SELECT row_number() OVER (ORDER BY staging_id) AS rejected_id, staging_id, reject_reason
  FROM routed WHERE reject_reason IS NOT NULL
)
