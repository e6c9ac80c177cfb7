-- Current version of each claim: the row with the latest loaded_at.
SELECT claim_id, customer_id, policy_type, claim_type, claim_date, claim_amount, deductible, payout_amount, claim_status, processing_days, adjuster_id, province, claim_frequency_90d, amount_vs_avg_ratio, weekend_filing, late_reporting_days, documentation_score, witness_present, police_report_filed, previous_claims_count, policy_age_days, is_fraud, loaded_at
FROM claims_master
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1
