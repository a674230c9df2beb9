WITH
-- include: rental_state
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT p.customer_id) AS customers
FROM pay p JOIN cur c USING (rental_id) JOIN inventory i ON i.inventory_id = c.inventory_id
GROUP BY ALL
