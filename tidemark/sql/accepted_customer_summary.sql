WITH
-- include: customer_candidates
, g AS (SELECT city, age_group, customer_segment, count(*) AS customers,
               CAST(sum(total_amount) * 100 AS HUGEINT) AS cents FROM final_customers GROUP BY ALL)
SELECT city, age_group, customer_segment, customers, CAST(cents AS DECIMAL(38,0)) / 100 AS total_amount,
       CAST((2 * cents + customers) // (2 * customers) AS DECIMAL(38,0)) / 100 AS avg_amount
FROM g
