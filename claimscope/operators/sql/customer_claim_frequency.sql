-- The 50 customers with the most claim rows.
SELECT c.customer_id, p.first_name || ' ' || p.last_name AS customer_name, p.premium_tier,
       count(*) AS total_claims, (sum(round(c.claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_claimed, ((sum(round(c.claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(c.claim_amount), 0)) AS avg_claim
FROM claims_master c JOIN policyholders p ON p.customer_id = c.customer_id
GROUP BY c.customer_id, p.first_name, p.last_name, p.premium_tier
ORDER BY total_claims DESC, c.customer_id LIMIT 50
