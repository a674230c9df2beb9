WITH
-- include: customer_candidates
SELECT reject_reason, count(*) AS rejected_count FROM rejected_records GROUP BY reject_reason
