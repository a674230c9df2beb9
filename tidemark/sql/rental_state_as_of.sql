SELECT * FROM rental WHERE last_update <= TIMESTAMP '2025-06-30 23:59:59.999999'
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
