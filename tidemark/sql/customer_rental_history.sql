WITH
-- include: rental_state
, t AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental, max(rental_date) AS last_rental
        FROM cur GROUP BY customer_id),
pc AS (SELECT c.customer_id, fc.category_id, count(*) AS n FROM cur c JOIN inventory i USING (inventory_id)
       JOIN fc ON fc.film_id = i.film_id GROUP BY ALL),
fav AS (SELECT customer_id, arg_min(category_id, (-n, category_id)) AS favourite_category_id FROM pc GROUP BY customer_id),
paid AS (SELECT customer_id, sum(amount) AS paid FROM pay GROUP BY customer_id)
SELECT r.customer_id, coalesce(rentals, 0) AS rentals, first_rental, last_rental,
       CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS paid, favourite_category_id
FROM renter r LEFT JOIN t USING (customer_id) LEFT JOIN paid USING (customer_id) LEFT JOIN fav USING (customer_id)
