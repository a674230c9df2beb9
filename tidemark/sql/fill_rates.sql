WITH
-- include: customer_candidates
, c AS (SELECT count(*) AS n, count(age) AS age, count(city) AS city, count(email) AS email,
               count(full_name) AS full_name, count(order_date) AS order_date, count(phone) AS phone
        FROM final_customers)
SELECT col AS column_name, CASE WHEN n > 0 THEN CAST((20000 * v + n) // (2 * n) AS DECIMAL(18,0)) / 100 END AS fill_rate
FROM c, (VALUES ('age'), ('city'), ('email'), ('full_name'), ('order_date'), ('phone')) AS k(col),
     LATERAL (SELECT CASE col WHEN 'age' THEN c.age WHEN 'city' THEN c.city WHEN 'email' THEN c.email
                     WHEN 'full_name' THEN c.full_name WHEN 'order_date' THEN c.order_date ELSE c.phone END AS v)
