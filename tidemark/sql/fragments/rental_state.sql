-- Current rentals (latest written row per rental) and payments counted once.
cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
open_copy AS (SELECT DISTINCT inventory_id FROM cur WHERE return_date IS NULL),
fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
cat_names AS (
  SELECT category_id, arg_min(name, (-n, name)) AS category FROM (
    SELECT category_id, name, count(*) AS n FROM (
      SELECT DISTINCT film_id, category_id, trim(category_name, ' ') AS name, last_update FROM film_category)
    GROUP BY ALL) GROUP BY category_id)
