WITH
-- include: rental_state
, t AS (SELECT DISTINCT fa.actor_id, fa.film_id, f.title, fc.category_id, n.category
        FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa JOIN film f USING (film_id)
        JOIN fc USING (film_id) JOIN cat_names n USING (category_id)),
per_cat AS (SELECT actor_id, category_id, category || ': ' || array_to_string(list_sort(list(title COLLATE "C")), ', ') AS e
            FROM t GROUP BY actor_id, category_id, category),
info AS (SELECT actor_id, array_to_string(list_sort(list(DISTINCT e COLLATE "C")), ', ') AS film_info FROM per_cat GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN info i USING (actor_id)
