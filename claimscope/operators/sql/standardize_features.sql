-- Features centred and scaled by mean and population standard deviation.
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
),
s AS (SELECT avg(claim_amount) AS m_claim_amount, stddev_pop(claim_amount) AS s_claim_amount,
           avg(claim_frequency_90d) AS m_claim_frequency_90d, stddev_pop(claim_frequency_90d) AS s_claim_frequency_90d,
           avg(amount_vs_avg_ratio) AS m_amount_vs_avg_ratio, stddev_pop(amount_vs_avg_ratio) AS s_amount_vs_avg_ratio,
           avg(weekend_filing) AS m_weekend_filing, stddev_pop(weekend_filing) AS s_weekend_filing,
           avg(late_reporting_days) AS m_late_reporting_days, stddev_pop(late_reporting_days) AS s_late_reporting_days,
           avg(documentation_score) AS m_documentation_score, stddev_pop(documentation_score) AS s_documentation_score,
           avg(witness_present) AS m_witness_present, stddev_pop(witness_present) AS s_witness_present,
           avg(police_report_filed) AS m_police_report_filed, stddev_pop(police_report_filed) AS s_police_report_filed,
           avg(previous_claims_count) AS m_previous_claims_count, stddev_pop(previous_claims_count) AS s_previous_claims_count,
           avg(policy_age_days) AS m_policy_age_days, stddev_pop(policy_age_days) AS s_policy_age_days,
           avg(processing_days) AS m_processing_days, stddev_pop(processing_days) AS s_processing_days,
           avg(risk_composite) AS m_risk_composite, stddev_pop(risk_composite) AS s_risk_composite,
           avg(amount_per_processing_day) AS m_amount_per_processing_day, stddev_pop(amount_per_processing_day) AS s_amount_per_processing_day,
           avg(high_amount_flag) AS m_high_amount_flag, stddev_pop(high_amount_flag) AS s_high_amount_flag,
           avg(new_customer_flag) AS m_new_customer_flag, stddev_pop(new_customer_flag) AS s_new_customer_flag,
           avg(low_doc_score_flag) AS m_low_doc_score_flag, stddev_pop(low_doc_score_flag) AS s_low_doc_score_flag,
           avg(policy_type_encoded) AS m_policy_type_encoded, stddev_pop(policy_type_encoded) AS s_policy_type_encoded,
           avg(claim_type_encoded) AS m_claim_type_encoded, stddev_pop(claim_type_encoded) AS s_claim_type_encoded,
           avg(province_encoded) AS m_province_encoded, stddev_pop(province_encoded) AS s_province_encoded
      FROM fm)
SELECT fm.claim_id, fm.loaded_at,
       CASE WHEN s.s_claim_amount = 0 THEN fm.claim_amount - s.m_claim_amount ELSE (fm.claim_amount - s.m_claim_amount) / s.s_claim_amount END AS claim_amount,
       CASE WHEN s.s_claim_frequency_90d = 0 THEN fm.claim_frequency_90d - s.m_claim_frequency_90d ELSE (fm.claim_frequency_90d - s.m_claim_frequency_90d) / s.s_claim_frequency_90d END AS claim_frequency_90d,
       CASE WHEN s.s_amount_vs_avg_ratio = 0 THEN fm.amount_vs_avg_ratio - s.m_amount_vs_avg_ratio ELSE (fm.amount_vs_avg_ratio - s.m_amount_vs_avg_ratio) / s.s_amount_vs_avg_ratio END AS amount_vs_avg_ratio,
       CASE WHEN s.s_weekend_filing = 0 THEN fm.weekend_filing - s.m_weekend_filing ELSE (fm.weekend_filing - s.m_weekend_filing) / s.s_weekend_filing END AS weekend_filing,
       CASE WHEN s.s_late_reporting_days = 0 THEN fm.late_reporting_days - s.m_late_reporting_days ELSE (fm.late_reporting_days - s.m_late_reporting_days) / s.s_late_reporting_days END AS late_reporting_days,
       CASE WHEN s.s_documentation_score = 0 THEN fm.documentation_score - s.m_documentation_score ELSE (fm.documentation_score - s.m_documentation_score) / s.s_documentation_score END AS documentation_score,
       CASE WHEN s.s_witness_present = 0 THEN fm.witness_present - s.m_witness_present ELSE (fm.witness_present - s.m_witness_present) / s.s_witness_present END AS witness_present,
       CASE WHEN s.s_police_report_filed = 0 THEN fm.police_report_filed - s.m_police_report_filed ELSE (fm.police_report_filed - s.m_police_report_filed) / s.s_police_report_filed END AS police_report_filed,
       CASE WHEN s.s_previous_claims_count = 0 THEN fm.previous_claims_count - s.m_previous_claims_count ELSE (fm.previous_claims_count - s.m_previous_claims_count) / s.s_previous_claims_count END AS previous_claims_count,
       CASE WHEN s.s_policy_age_days = 0 THEN fm.policy_age_days - s.m_policy_age_days ELSE (fm.policy_age_days - s.m_policy_age_days) / s.s_policy_age_days END AS policy_age_days,
       CASE WHEN s.s_processing_days = 0 THEN fm.processing_days - s.m_processing_days ELSE (fm.processing_days - s.m_processing_days) / s.s_processing_days END AS processing_days,
       CASE WHEN s.s_risk_composite = 0 THEN fm.risk_composite - s.m_risk_composite ELSE (fm.risk_composite - s.m_risk_composite) / s.s_risk_composite END AS risk_composite,
       CASE WHEN s.s_amount_per_processing_day = 0 THEN fm.amount_per_processing_day - s.m_amount_per_processing_day ELSE (fm.amount_per_processing_day - s.m_amount_per_processing_day) / s.s_amount_per_processing_day END AS amount_per_processing_day,
       CASE WHEN s.s_high_amount_flag = 0 THEN fm.high_amount_flag - s.m_high_amount_flag ELSE (fm.high_amount_flag - s.m_high_amount_flag) / s.s_high_amount_flag END AS high_amount_flag,
       CASE WHEN s.s_new_customer_flag = 0 THEN fm.new_customer_flag - s.m_new_customer_flag ELSE (fm.new_customer_flag - s.m_new_customer_flag) / s.s_new_customer_flag END AS new_customer_flag,
       CASE WHEN s.s_low_doc_score_flag = 0 THEN fm.low_doc_score_flag - s.m_low_doc_score_flag ELSE (fm.low_doc_score_flag - s.m_low_doc_score_flag) / s.s_low_doc_score_flag END AS low_doc_score_flag,
       CASE WHEN s.s_policy_type_encoded = 0 THEN fm.policy_type_encoded - s.m_policy_type_encoded ELSE (fm.policy_type_encoded - s.m_policy_type_encoded) / s.s_policy_type_encoded END AS policy_type_encoded,
       CASE WHEN s.s_claim_type_encoded = 0 THEN fm.claim_type_encoded - s.m_claim_type_encoded ELSE (fm.claim_type_encoded - s.m_claim_type_encoded) / s.s_claim_type_encoded END AS claim_type_encoded,
       CASE WHEN s.s_province_encoded = 0 THEN fm.province_encoded - s.m_province_encoded ELSE (fm.province_encoded - s.m_province_encoded) / s.s_province_encoded END AS province_encoded
FROM fm, s
