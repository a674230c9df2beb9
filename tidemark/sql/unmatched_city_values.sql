WITH v AS (SELECT city_raw, lower(replace(trim(city_raw, ' '), 'İ', 'i' || chr(775))) AS city_value FROM staging_customers)
SELECT city_value, count(*) AS row_count, min(city_raw COLLATE "C") AS example_raw FROM v
WHERE city_value IS NOT NULL AND city_value <> '' AND city_value NOT IN (SELECT city_alias FROM city_aliases)
GROUP BY city_value
