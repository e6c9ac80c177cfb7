-- Rows per policy type.
SELECT policy_type, count(*) AS count FROM claims_master WHERE policy_type IS NOT NULL
GROUP BY policy_type ORDER BY count DESC, policy_type
