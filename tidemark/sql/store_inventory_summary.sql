WITH
-- include: rental_state
SELECT store_id, count(*) AS copies, count(DISTINCT film_id) AS films, count(o.inventory_id) AS copies_out,
       count(*) - count(o.inventory_id) AS in_stock, count(o.inventory_id) / count(*) AS out_share
FROM inventory i LEFT JOIN open_copy o USING (inventory_id) GROUP BY store_id
