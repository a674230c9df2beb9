WITH
-- include: rental_state
, r AS (
  SELECT c.rental_id, c.customer_id, c.inventory_id, i.film_id, c.rental_date,
         c.rental_date + to_days(f.rental_duration) AS due
  FROM cur c JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
  WHERE c.rental_date <= TIMESTAMP '2026-09-01' AND (c.return_date IS NULL OR c.return_date > TIMESTAMP '2026-09-01'))
SELECT *, (epoch_us(TIMESTAMP '2026-09-01') - epoch_us(due)) // 86400000000 AS days_overdue
FROM r WHERE due < TIMESTAMP '2026-09-01'
