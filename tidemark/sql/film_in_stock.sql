WITH
-- include: rental_state
SELECT film_id, store_id, inventory_id FROM inventory WHERE inventory_id NOT IN (SELECT inventory_id FROM open_copy)
