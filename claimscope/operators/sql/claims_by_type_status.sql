-- Claim count and amount per claim type and status.
SELECT claim_type, claim_status, count(*) AS count, (sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_amount
FROM claims_master GROUP BY claim_type, claim_status
ORDER BY claim_type NULLS FIRST, count DESC, claim_status NULLS FIRST
