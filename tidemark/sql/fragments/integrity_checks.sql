-- Violations of keys, required values, value rules and references, as
-- (table_name, rule_name, row_key, ...) rows.
cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
uniq AS (
  SELECT 'actor' AS table_name, 'unique(actor_id)' AS rule_name, CAST(actor_id AS VARCHAR) AS row_key, count(*) AS occurrences FROM actor WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING count(*) > 1
  UNION ALL SELECT 'film', 'unique(film_id)', CAST(film_id AS VARCHAR), count(*) FROM film WHERE film_id IS NOT NULL GROUP BY film_id HAVING count(*) > 1
  UNION ALL SELECT 'film_actor', 'unique(actor_id,film_id)', actor_id || '|' || film_id, count(*) FROM film_actor WHERE actor_id IS NOT NULL AND film_id IS NOT NULL GROUP BY actor_id, film_id HAVING count(*) > 1
  UNION ALL SELECT 'film_category', 'unique(film_id,category_id)', film_id || '|' || category_id, count(*) FROM film_category WHERE film_id IS NOT NULL AND category_id IS NOT NULL GROUP BY film_id, category_id HAVING count(*) > 1
  UNION ALL SELECT 'inventory', 'unique(inventory_id)', CAST(inventory_id AS VARCHAR), count(*) FROM inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1
  UNION ALL SELECT 'renter', 'unique(customer_id)', CAST(customer_id AS VARCHAR), count(*) FROM renter WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'store', 'unique(store_id)', CAST(store_id AS VARCHAR), count(*) FROM store WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
  UNION ALL SELECT 'store', 'unique(manager_staff_id)', CAST(manager_staff_id AS VARCHAR), count(*) FROM store WHERE manager_staff_id IS NOT NULL GROUP BY manager_staff_id HAVING count(*) > 1
  UNION ALL SELECT 'staff', 'unique(staff_id)', CAST(staff_id AS VARCHAR), count(*) FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1
  UNION ALL SELECT 'payment', 'unique(payment_id)', CAST(payment_id AS VARCHAR), count(*) FROM payment WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
  UNION ALL SELECT 'city_aliases', 'unique(city_alias)', city_alias, count(*) FROM city_aliases WHERE city_alias IS NOT NULL GROUP BY city_alias HAVING count(*) > 1
  UNION ALL SELECT 'staging_customers', 'unique(staging_id)', CAST(staging_id AS VARCHAR), count(*) FROM staging_customers WHERE staging_id IS NOT NULL GROUP BY staging_id HAVING count(*) > 1
  UNION ALL SELECT 'rental', 'unique(rental_id)', CAST(rental_id AS VARCHAR), count(*) FROM cur WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 1
  UNION ALL SELECT 'rental', 'unique(rental_date,inventory_id,customer_id)',
         strftime(rental_date, '%Y-%m-%d %H:%M:%S.%f') || '|' || inventory_id || '|' || customer_id, count(*)
         FROM cur WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL AND customer_id IS NOT NULL
         GROUP BY rental_date, inventory_id, customer_id HAVING count(*) > 1
),
nn(table_name, rule_name, row_key, bad_value) AS (
  SELECT 'film', 'not_null(' || c || ')', CAST(film_id AS VARCHAR), NULL FROM film,
    (VALUES ('title'), ('language_id'), ('rental_duration'), ('rental_rate'), ('replacement_cost'), ('last_update')) v(c)
    WHERE CASE c WHEN 'title' THEN title IS NULL WHEN 'language_id' THEN language_id IS NULL
      WHEN 'rental_duration' THEN rental_duration IS NULL WHEN 'rental_rate' THEN rental_rate IS NULL
      WHEN 'replacement_cost' THEN replacement_cost IS NULL ELSE last_update IS NULL END
  UNION ALL SELECT 'film', 'rating_enum', CAST(film_id AS VARCHAR), rating FROM film
    WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
  UNION ALL SELECT 'film', 'year_domain', CAST(film_id AS VARCHAR), CAST(release_year AS VARCHAR) FROM film
    WHERE release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155
  UNION ALL SELECT 'actor', 'not_null(' || k || ')', coalesce(CAST(i AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT actor_id AS i, actor_id IS NULL AS "actor_id", first_name IS NULL AS "first_name",
                          last_name IS NULL AS "last_name", last_update IS NULL AS "last_update" FROM actor)
          ON "actor_id", "first_name", "last_name", "last_update" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'film_actor', 'not_null(' || k || ')', coalesce(CAST(a AS VARCHAR), '') || '|' || coalesce(CAST(f AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT actor_id AS a, film_id AS f, actor_id IS NULL AS "actor_id", film_id IS NULL AS "film_id",
                          last_update IS NULL AS "last_update" FROM film_actor)
          ON "actor_id", "film_id", "last_update" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'film_category', 'not_null(' || k || ')', coalesce(CAST(f AS VARCHAR), '') || '|' || coalesce(CAST(c AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT film_id AS f, category_id AS c, film_id IS NULL AS "film_id", category_id IS NULL AS "category_id",
                          category_name IS NULL AS "category_name", last_update IS NULL AS "last_update" FROM film_category)
          ON "film_id", "category_id", "category_name", "last_update" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'inventory', 'not_null(' || k || ')', coalesce(CAST(i AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT inventory_id AS i, inventory_id IS NULL AS "inventory_id", film_id IS NULL AS "film_id",
                          store_id IS NULL AS "store_id", last_update IS NULL AS "last_update" FROM inventory)
          ON "inventory_id", "film_id", "store_id", "last_update" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'payment', 'not_null(' || k || ')', coalesce(CAST(p AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT payment_id AS p, payment_id IS NULL AS "payment_id", customer_id IS NULL AS "customer_id",
                          staff_id IS NULL AS "staff_id", rental_id IS NULL AS "rental_id", amount IS NULL AS "amount",
                          payment_date IS NULL AS "payment_date" FROM payment)
          ON "payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'renter', 'not_null(' || k || ')', coalesce(CAST(i AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT customer_id AS i, store_id IS NULL AS "store_id", first_name IS NULL AS "first_name",
                          last_name IS NULL AS "last_name", address IS NULL AS "address", activebool IS NULL AS "activebool",
                          create_date IS NULL AS "create_date" FROM renter)
          ON "store_id", "first_name", "last_name", "address", "activebool", "create_date" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'rental', 'not_null(' || k || ')', coalesce(CAST(i AS VARCHAR), '') || '|' || coalesce(strftime(t, '%Y-%m-%d %H:%M:%S.%f'), ''), NULL
    FROM (UNPIVOT (SELECT rental_id AS i, last_update AS t, rental_date IS NULL AS "rental_date", inventory_id IS NULL AS "inventory_id",
                          customer_id IS NULL AS "customer_id", staff_id IS NULL AS "staff_id", last_update IS NULL AS "last_update" FROM rental)
          ON "rental_date", "inventory_id", "customer_id", "staff_id", "last_update" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'staff', 'not_null(' || k || ')', coalesce(CAST(i AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT staff_id AS i, first_name IS NULL AS "first_name", last_name IS NULL AS "last_name",
                          store_id IS NULL AS "store_id", active IS NULL AS "active", username IS NULL AS "username",
                          last_update IS NULL AS "last_update" FROM staff)
          ON "first_name", "last_name", "store_id", "active", "username", "last_update" INTO NAME k VALUE missing) WHERE missing
  UNION ALL SELECT 'store', 'not_null(' || k || ')', coalesce(CAST(i AS VARCHAR), ''), NULL
    FROM (UNPIVOT (SELECT store_id AS i, manager_staff_id IS NULL AS "manager_staff_id", address IS NULL AS "address",
                          last_update IS NULL AS "last_update" FROM store)
          ON "manager_staff_id", "address", "last_update" INTO NAME k VALUE missing) WHERE missing
),
vals AS (SELECT DISTINCT * FROM nn),
refs AS (SELECT DISTINCT * FROM (
  SELECT 'film_category' AS table_name, 'fk(film_id->film.film_id)' AS rule_name, film_id || '|' || category_id AS row_key, film_id AS bad_value
    FROM film_category WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)
  UNION ALL SELECT 'film_actor', 'fk(film_id->film.film_id)', actor_id || '|' || film_id, film_id
    FROM film_actor WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)
  UNION ALL SELECT 'inventory', 'fk(film_id->film.film_id)', CAST(inventory_id AS VARCHAR), film_id
    FROM inventory WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)
  UNION ALL SELECT 'film_actor', 'fk(actor_id->actor.actor_id)', actor_id || '|' || film_id, actor_id
    FROM film_actor WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL)
  UNION ALL SELECT 'rental', 'fk(inventory_id->inventory.inventory_id)', rental_id || '|' || strftime(last_update, '%Y-%m-%d %H:%M:%S.%f'), inventory_id
    FROM rental WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)
  UNION ALL SELECT 'rental', 'fk(customer_id->renter.customer_id)', rental_id || '|' || strftime(last_update, '%Y-%m-%d %H:%M:%S.%f'), customer_id
    FROM rental WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'payment', 'fk(customer_id->renter.customer_id)', CAST(payment_id AS VARCHAR), customer_id
    FROM payment WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'rental', 'fk(staff_id->staff.staff_id)', rental_id || '|' || strftime(last_update, '%Y-%m-%d %H:%M:%S.%f'), staff_id
    FROM rental WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
  UNION ALL SELECT 'payment', 'fk(staff_id->staff.staff_id)', CAST(payment_id AS VARCHAR), staff_id
    FROM payment WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
  UNION ALL SELECT 'store', 'fk(manager_staff_id->staff.staff_id)', CAST(store_id AS VARCHAR), manager_staff_id
    FROM store WHERE manager_staff_id IS NOT NULL AND manager_staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
  UNION ALL SELECT 'payment', 'fk(rental_id->rental.rental_id)', CAST(payment_id AS VARCHAR), rental_id
    FROM payment WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL)
))
