WITH
-- include: rental_state
, r AS (
  SELECT c.customer_id, f.rental_rate,
         greatest(coalesce(epoch_us(c.return_date) - epoch_us(c.rental_date) - f.rental_duration * 86400000000, 0), 0) AS late_us
  FROM cur c JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
  WHERE c.rental_date <= TIMESTAMP '2026-01-01 00:00:00'),
fees AS (SELECT customer_id, sum(rental_rate) AS rental_fees, sum(late_us) AS late_us FROM r GROUP BY customer_id),
paid AS (SELECT customer_id, sum(amount) AS payments FROM pay WHERE payment_date <= TIMESTAMP '2026-01-01 00:00:00' GROUP BY customer_id)
SELECT c.customer_id,
  CAST(coalesce(rental_fees, 0) AS DECIMAL(18,2)) AS rental_fees,
  CAST(coalesce(late_us, 0) // 86400000000 AS DECIMAL(18,2)) AS late_fees,
  CAST(coalesce(payments, 0) AS DECIMAL(18,2)) AS payments,
  CAST(coalesce(rental_fees, 0) + coalesce(late_us, 0) // 86400000000 - coalesce(payments, 0) AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN fees USING (customer_id) LEFT JOIN paid USING (customer_id)
