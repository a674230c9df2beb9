WITH
-- include: rental_state
, r AS (SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, count(DISTINCT customer_id) AS active_renters,
               count(*) AS rentals, count(*) FILTER (WHERE customer_id = 1) AS counter_rentals FROM cur GROUP BY ALL),
p AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(DISTINCT customer_id) AS paying_customers
      FROM pay GROUP BY ALL)
SELECT coalesce(r.month, p.month) AS month, coalesce(active_renters, 0) AS active_renters,
       coalesce(paying_customers, 0) AS paying_customers, coalesce(rentals, 0) AS rentals,
       coalesce(counter_rentals, 0) AS counter_rentals
FROM r FULL JOIN p ON r.month = p.month
