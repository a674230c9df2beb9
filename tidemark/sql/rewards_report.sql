WITH
-- include: rental_state
, q AS (SELECT customer_id FROM pay
        WHERE payment_date >= TIMESTAMP '2026-03-01' AND payment_date < TIMESTAMP '2026-04-01'
        GROUP BY customer_id HAVING count(*) > 2 AND sum(amount) > 10.00)
SELECT * FROM renter WHERE customer_id IN (SELECT customer_id FROM q)
