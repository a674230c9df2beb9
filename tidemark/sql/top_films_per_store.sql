WITH
-- include: rental_state
, n AS (SELECT i.store_id, i.film_id, count(*) AS rentals FROM cur c JOIN inventory i USING (inventory_id) GROUP BY ALL)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS INTEGER) AS film_rank,
       film_id, rentals
FROM n QUALIFY film_rank <= 10
