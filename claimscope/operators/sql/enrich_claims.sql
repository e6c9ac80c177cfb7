-- Claims with the customer's province and tier and the recomputed policy age.
SELECT c.claim_id, c.loaded_at, c.customer_id, c.claim_date, p.province AS customer_province, p.premium_tier,
       datediff('day', p.customer_since, c.claim_date)::INTEGER AS policy_age_days
FROM claims_master c JOIN policyholders p ON p.customer_id = c.customer_id
