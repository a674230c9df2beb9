WITH
-- include: rental_state
SELECT i.store_id, CAST(p.payment_date AS DATE) AS day, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM pay p LEFT JOIN cur c USING (rental_id) LEFT JOIN inventory i ON i.inventory_id = c.inventory_id
GROUP BY ALL
