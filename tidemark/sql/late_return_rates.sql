WITH
-- include: rental_state
, r AS (SELECT i.store_id, CAST(date_trunc('month', c.rental_date) AS DATE) AS month,
               epoch_us(c.return_date) - epoch_us(c.rental_date) - f.rental_duration * 86400000000 AS over_us
        FROM cur c JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
        WHERE c.return_date IS NOT NULL)
SELECT store_id, month, count(*) AS returned, count(*) FILTER (WHERE over_us > 0) AS late,
       count(*) FILTER (WHERE over_us > 0) / count(*) AS late_share,
       avg(over_us / 86400000000.0) FILTER (WHERE over_us > 0) AS avg_days_late
FROM r GROUP BY ALL
