WITH
-- include: rental_state
, copies AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id),
r AS (SELECT i.film_id, count(*) AS rentals, count(DISTINCT c.customer_id) AS renters
      FROM cur c JOIN inventory i USING (inventory_id) GROUP BY i.film_id)
SELECT f.film_id, coalesce(copies, 0) AS copies, coalesce(rentals, 0) AS rentals, coalesce(renters, 0) AS renters,
       CASE WHEN coalesce(copies, 0) > 0 THEN coalesce(rentals, 0) / copies END AS rentals_per_copy
FROM film f LEFT JOIN copies USING (film_id) LEFT JOIN r USING (film_id)
