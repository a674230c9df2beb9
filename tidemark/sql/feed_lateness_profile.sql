WITH r AS (SELECT DISTINCT * FROM rental),
e AS (SELECT coalesce(return_date, rental_date) AS ev, epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date)) AS lat FROM r)
SELECT CAST(ev AS DATE) AS day, count(*) AS row_count, count(*) FILTER (WHERE lat > 86400000000) AS late_rows,
       max(lat) / 3600000000.0 AS max_lateness_hours
FROM e GROUP BY ALL
