-- Deductible from policy type and tier (500 otherwise) and the payout it leaves.
WITH schedule AS (SELECT policy_type, premium_tier, min(deductible) AS deductible FROM policy_terms GROUP BY ALL)
SELECT c.claim_id, c.loaded_at, p.premium_tier,
       coalesce(s.deductible, 500)::INTEGER AS deductible,
       CASE WHEN c.claim_amount IS NULL THEN NULL
            ELSE round(greatest(0, c.claim_amount - coalesce(s.deductible, 500)), 2) END AS payout_amount
FROM claims_master c
LEFT JOIN policyholders p ON p.customer_id = c.customer_id
LEFT JOIN schedule s ON s.policy_type = c.policy_type AND s.premium_tier = p.premium_tier
