WITH t AS (
  SELECT DISTINCT film_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, description)), '[\p{L}\p{N}]+')) AS lexeme
  FROM film)
SELECT f.film_id, f.title FROM film f
WHERE f.film_id IN (SELECT film_id FROM t WHERE lexeme = 'lighthouse')
  AND f.film_id IN (SELECT film_id FROM t WHERE lexeme = 'locksmith')
