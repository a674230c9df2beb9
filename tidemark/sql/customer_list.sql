SELECT customer_id AS id, concat_ws(' ', first_name, last_name) AS name, address, postal_code AS "zip code",
       phone, city, country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
