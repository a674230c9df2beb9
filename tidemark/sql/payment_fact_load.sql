SELECT DISTINCT p.* FROM payment p
WHERE p.rental_id IN (SELECT rental_id FROM rental) AND p.customer_id IN (SELECT customer_id FROM renter)
  AND p.staff_id IN (SELECT staff_id FROM staff)
