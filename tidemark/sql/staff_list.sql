SELECT staff_id AS id, concat_ws(' ', first_name, last_name) AS name, address, postal_code AS "zip code",
       phone, city, country, store_id AS sid
FROM staff
