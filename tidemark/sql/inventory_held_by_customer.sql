WITH
-- include: rental_state
SELECT inventory_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id,
       arg_max(rental_id, (rental_date, rental_id)) AS rental_id
FROM cur WHERE return_date IS NULL AND inventory_id IN (SELECT inventory_id FROM inventory)
GROUP BY inventory_id
