-- Approved claims whose payout differs from what the policy in force on the day of loss allows.
WITH cur AS (SELECT * FROM claims_master QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1),
a AS (SELECT c.*, EXISTS (SELECT 1 FROM policies p WHERE p.customer_id = c.customer_id AND p.policy_type = c.policy_type
                          AND p.term_start <= c.claim_date AND c.claim_date < p.term_end) AS in_force,
             (SELECT min(amount_cap) FROM policy_terms t WHERE t.policy_type = c.policy_type) AS cap,
             (SELECT min(deductible) FROM policy_terms t JOIN policyholders h ON t.premium_tier = h.premium_tier
              WHERE t.policy_type = c.policy_type AND h.customer_id = c.customer_id) AS own
      FROM cur c WHERE claim_status = 'Approved' AND claim_amount IS NOT NULL AND payout_amount IS NOT NULL),
d AS (SELECT *, CASE WHEN in_force THEN round(greatest(0, least(claim_amount, coalesce(cap, claim_amount)) - coalesce(own, 500)), 2) ELSE 0 END AS due FROM a)
SELECT claim_id, customer_id, in_force, payout_amount, due, round(payout_amount - due, 2) AS overpaid FROM d WHERE round(payout_amount - due, 2) <> 0
