-- The latest 12 months with claims.
SELECT * FROM (
    SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS count, coalesce((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100), 0) AS amount
    FROM claims_master GROUP BY month ORDER BY month DESC LIMIT 12)
ORDER BY month
