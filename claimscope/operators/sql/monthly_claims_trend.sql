-- Claim count and amounts per claim month.
SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS claim_count,
       (sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_amount, ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) AS avg_amount
FROM claims_master GROUP BY month ORDER BY month
