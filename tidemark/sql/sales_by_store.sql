WITH
-- include: rental_state
SELECT s.store_id, s.city || ',' || s.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM pay p JOIN cur c USING (rental_id) JOIN inventory i ON i.inventory_id = c.inventory_id
JOIN store s ON s.store_id = i.store_id JOIN staff m ON m.staff_id = s.manager_staff_id
GROUP BY ALL
