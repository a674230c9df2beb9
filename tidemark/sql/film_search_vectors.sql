WITH t AS (
  SELECT film_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, description)), '[\p{L}\p{N}]+')) AS lexeme,
         unnest(range(1, len(regexp_extract_all(lower(concat_ws(' ', title, description)), '[\p{L}\p{N}]+')) + 1)) AS pos
  FROM film)
SELECT film_id, lexeme, list_sort(list(CAST(pos AS INTEGER))) AS positions FROM t
WHERE lexeme NOT IN ('a', 'an', 'and', 'in', 'must', 'near', 'of', 'the', 'to', 'who')
GROUP BY ALL
