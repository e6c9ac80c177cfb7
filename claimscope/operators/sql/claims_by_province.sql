-- Claim count, amount and payout per province.
SELECT province, count(*) AS claim_count, (sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_claims,
       ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) AS avg_claim, (sum(round(payout_amount * 100)::BIGINT)::DOUBLE / 100) AS total_payout
FROM claims_master GROUP BY province ORDER BY claim_count DESC, province NULLS FIRST
