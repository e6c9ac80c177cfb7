-- Claims whose customer holds the matching policy.
SELECT claim_id, customer_id, policy_type, claim_type, claim_date, claim_amount, deductible, payout_amount, claim_status, processing_days, adjuster_id, province, claim_frequency_90d, amount_vs_avg_ratio, weekend_filing, late_reporting_days, documentation_score, witness_present, police_report_filed, previous_claims_count, policy_age_days, is_fraud, loaded_at
FROM claims_master c
WHERE EXISTS (
    SELECT 1 FROM policyholders p
    WHERE p.customer_id = c.customer_id
      AND ((c.policy_type = 'Auto' AND p.has_auto_policy) OR (c.policy_type = 'Home' AND p.has_home_policy)))
