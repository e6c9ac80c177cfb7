-- Claim count, amounts and payout per policy type.
SELECT policy_type, count(*) AS total_claims, (sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_amount,
       ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) AS avg_amount, (sum(round(payout_amount * 100)::BIGINT)::DOUBLE / 100) AS total_payout
FROM claims_master GROUP BY policy_type ORDER BY total_claims DESC, policy_type NULLS FIRST
