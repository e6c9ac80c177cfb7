-- Rows and amount per province.
SELECT province, count(*) AS count, coalesce((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100), 0) AS amount
FROM claims_master WHERE province IS NOT NULL GROUP BY province ORDER BY province
