-- The 19 model features, NULLs filled with 0.
WITH v_policy_type AS (SELECT policy_type AS v, (row_number() OVER (ORDER BY policy_type) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT policy_type FROM claims_master WHERE policy_type IS NOT NULL)), v_claim_type AS (SELECT claim_type AS v, (row_number() OVER (ORDER BY claim_type) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT claim_type FROM claims_master WHERE claim_type IS NOT NULL)), v_province AS (SELECT province AS v, (row_number() OVER (ORDER BY province) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT province FROM claims_master WHERE province IS NOT NULL)),
fm AS (
    SELECT c.claim_id, c.loaded_at,
           coalesce(c.claim_amount, 0)::DOUBLE AS claim_amount,
           coalesce(c.claim_frequency_90d, 0)::DOUBLE AS claim_frequency_90d,
           coalesce(c.amount_vs_avg_ratio, 0)::DOUBLE AS amount_vs_avg_ratio,
           coalesce(c.weekend_filing, 0)::DOUBLE AS weekend_filing,
           coalesce(c.late_reporting_days, 0)::DOUBLE AS late_reporting_days,
           coalesce(c.documentation_score, 0)::DOUBLE AS documentation_score,
           coalesce(c.witness_present, 0)::DOUBLE AS witness_present,
           coalesce(c.police_report_filed, 0)::DOUBLE AS police_report_filed,
           coalesce(c.previous_claims_count, 0)::DOUBLE AS previous_claims_count,
           coalesce(c.policy_age_days, 0)::DOUBLE AS policy_age_days,
           coalesce(c.processing_days, 0)::DOUBLE AS processing_days,
           coalesce((0.3 * c.amount_vs_avg_ratio + 0.2 * claim_frequency_90d + 0.2 * (100 - documentation_score) / 100.0 + 0.15 * late_reporting_days / 20.0 + 0.15 * (1 - police_report_filed))::DOUBLE, 0) AS risk_composite,
           coalesce(c.claim_amount / (c.processing_days + 1), 0)::DOUBLE AS amount_per_processing_day,
           (CASE WHEN c.claim_amount > (SELECT quantile_cont(claim_amount, 0.9) FROM claims_master) THEN 1 ELSE 0 END)::DOUBLE
             AS high_amount_flag,
           (CASE WHEN c.policy_age_days < 180 THEN 1 ELSE 0 END)::DOUBLE AS new_customer_flag,
           (CASE WHEN c.documentation_score < 70 THEN 1 ELSE 0 END)::DOUBLE AS low_doc_score_flag,
           coalesce(a.code, 0)::DOUBLE AS policy_type_encoded,
           coalesce(b.code, 0)::DOUBLE AS claim_type_encoded,
           coalesce(p.code, 0)::DOUBLE AS province_encoded
    FROM claims_master c
    LEFT JOIN v_policy_type a ON a.v = c.policy_type
    LEFT JOIN v_claim_type b ON b.v = c.claim_type
    LEFT JOIN v_province p ON p.v = c.province
)
SELECT * FROM fm
