WITH
-- include: rental_state
SELECT fc.category_id, n.category, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM pay p JOIN cur c USING (rental_id) JOIN inventory i ON i.inventory_id = c.inventory_id
JOIN film f ON f.film_id = i.film_id JOIN fc ON fc.film_id = f.film_id JOIN cat_names n ON n.category_id = fc.category_id
GROUP BY ALL
