-- Amounts capped at the policy type's limit.
WITH caps AS (SELECT policy_type, min(amount_cap) AS cap FROM policy_terms GROUP BY policy_type)
SELECT c.claim_id, c.loaded_at, c.policy_type, c.claim_amount,
       CASE WHEN c.claim_amount IS NULL THEN NULL
            WHEN k.cap IS NULL THEN c.claim_amount
            WHEN c.claim_amount < k.cap THEN c.claim_amount ELSE k.cap END AS capped_amount
FROM claims_master c LEFT JOIN caps k ON k.policy_type = c.policy_type
