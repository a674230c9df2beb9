WITH b AS (
  SELECT r.customer_id,
    (SELECT count(DISTINCT rental_id) FROM rental x WHERE x.customer_id = r.customer_id) AS blocking_rentals,
    (SELECT count(DISTINCT payment_id) FROM payment x WHERE x.customer_id = r.customer_id) AS blocking_payments
  FROM renter r WHERE NOT r.activebool)
SELECT *, blocking_rentals = 0 AND blocking_payments = 0 AS deleted FROM b
