-- Payout per province over approved claims.
SELECT province, (sum(round(payout_amount * 100)::BIGINT)::DOUBLE / 100) AS total_payout, count(*) AS claims,
       (sum(round(payout_amount * 100)::BIGINT)::DOUBLE / 100) / count(*) AS avg_payout_per_claim
FROM claims_master WHERE claim_status = 'Approved'
GROUP BY province ORDER BY avg_payout_per_claim DESC NULLS LAST, province NULLS FIRST
