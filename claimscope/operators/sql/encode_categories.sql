-- Category codes: position among the sorted distinct values.
WITH v_policy_type AS (SELECT policy_type AS v, (row_number() OVER (ORDER BY policy_type) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT policy_type FROM claims_master WHERE policy_type IS NOT NULL)), v_claim_type AS (SELECT claim_type AS v, (row_number() OVER (ORDER BY claim_type) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT claim_type FROM claims_master WHERE claim_type IS NOT NULL)), v_claim_status AS (SELECT claim_status AS v, (row_number() OVER (ORDER BY claim_status) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT claim_status FROM claims_master WHERE claim_status IS NOT NULL)), v_province AS (SELECT province AS v, (row_number() OVER (ORDER BY province) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT province FROM claims_master WHERE province IS NOT NULL))
SELECT c.claim_id, c.loaded_at, a.code AS policy_type_encoded, b.code AS claim_type_encoded,
       s.code AS claim_status_encoded, p.code AS province_encoded
FROM claims_master c
LEFT JOIN v_policy_type a ON a.v = c.policy_type
LEFT JOIN v_claim_type b ON b.v = c.claim_type
LEFT JOIN v_claim_status s ON s.v = c.claim_status
LEFT JOIN v_province p ON p.v = c.province
