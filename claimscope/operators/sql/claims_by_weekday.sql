-- Claim count and average amount per weekday, Sunday first.
SELECT dayname(claim_date) AS day_of_week, count(*) AS claim_count, ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) AS avg_amount
FROM claims_master GROUP BY day_of_week, dayofweek(claim_date) ORDER BY dayofweek(claim_date)
