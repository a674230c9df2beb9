SELECT staging_id, 1000 + row_number() OVER (ORDER BY loaded_at ASC NULLS LAST, staging_id) AS row_no
FROM staging_customers
