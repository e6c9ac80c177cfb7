-- Rows and amount per claim type.
SELECT claim_type AS type, count(*) AS count, coalesce((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100), 0) AS amount
FROM claims_master WHERE claim_type IS NOT NULL GROUP BY claim_type ORDER BY type
