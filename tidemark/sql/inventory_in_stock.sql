WITH
-- include: rental_state
SELECT i.inventory_id, i.film_id, i.store_id, o.inventory_id IS NULL AS in_stock
FROM inventory i LEFT JOIN open_copy o USING (inventory_id)
