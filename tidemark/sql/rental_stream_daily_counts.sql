WITH
-- include: rental_state
, c AS (SELECT cur.*, i.store_id FROM cur LEFT JOIN inventory i USING (inventory_id)),
s AS (SELECT store_id, CAST(rental_date AS DATE) AS day, count(DISTINCT rental_id) AS started FROM c GROUP BY ALL),
r AS (SELECT store_id, CAST(return_date AS DATE) AS day, count(DISTINCT rental_id) AS returned FROM c
      WHERE return_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.store_id, r.store_id) AS store_id, coalesce(s.day, r.day) AS day,
       coalesce(started, 0) AS started, coalesce(returned, 0) AS returned
FROM s FULL JOIN r ON s.store_id IS NOT DISTINCT FROM r.store_id AND s.day = r.day
