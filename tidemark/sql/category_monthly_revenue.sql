WITH
-- include: rental_state
, p AS (SELECT p.payment_id, p.amount, i.film_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month
        FROM pay p JOIN cur c USING (rental_id) JOIN inventory i ON i.inventory_id = c.inventory_id),
x AS (SELECT fc.category_id, p.month, sum(p.amount) AS revenue FROM p JOIN fc ON fc.film_id = p.film_id GROUP BY ALL),
t AS (SELECT month, sum(amount) AS total FROM p WHERE film_id IN (SELECT film_id FROM fc) GROUP BY month)
SELECT category_id, month, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM x JOIN t USING (month)
