WITH
-- include: rental_state
SELECT 'orphan_payment' AS issue, p.rental_id, p.payment_id, p.customer_id FROM pay p
WHERE p.rental_id NOT IN (SELECT rental_id FROM cur)
UNION ALL
SELECT 'customer_mismatch', p.rental_id, p.payment_id, p.customer_id FROM pay p JOIN cur c USING (rental_id)
WHERE p.customer_id <> c.customer_id
UNION ALL
SELECT 'paid_before_rental', p.rental_id, p.payment_id, p.customer_id FROM pay p JOIN cur c USING (rental_id)
WHERE p.payment_date < c.rental_date
UNION ALL
SELECT 'unpaid_rental', c.rental_id, NULL, c.customer_id FROM cur c
WHERE c.return_date IS NOT NULL AND c.rental_id NOT IN (SELECT rental_id FROM pay)
