-- Customers, claims and money per tier, customers without claims included.
SELECT p.premium_tier, count(DISTINCT p.customer_id) AS customers, count(c.claim_id) AS claims,
       (sum(round(c.claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_claimed, (sum(round(c.payout_amount * 100)::BIGINT)::DOUBLE / 100) AS total_payout,
       count(c.claim_id)::DOUBLE / count(DISTINCT p.customer_id) AS claims_per_customer
FROM policyholders p LEFT JOIN claims_master c ON c.customer_id = p.customer_id
GROUP BY p.premium_tier ORDER BY p.premium_tier NULLS FIRST
