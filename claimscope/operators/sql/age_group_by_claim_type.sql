-- Rows per dashboard age band and claim type.
WITH score_rows AS (
    SELECT claim_id, anomaly_score, ml_fraud_probability,
           round_even(CASE WHEN ml_fraud_probability IS NULL THEN anomaly_score
                           ELSE 0.4 * anomaly_score + 0.6 * ml_fraud_probability END * 10, 0) / 10 AS risk_score
    FROM claim_scores
),
risk AS (
    SELECT *,
           CASE WHEN risk_score > 0 AND risk_score <= 25 THEN 'Low'
                WHEN risk_score > 25 AND risk_score <= 50 THEN 'Medium'
                WHEN risk_score > 50 AND risk_score <= 75 THEN 'High'
                WHEN risk_score > 75 AND risk_score <= 100 THEN 'Critical' END AS risk_category,
           coalesce(risk_score >= 70, false) AS flagged_for_review,
           coalesce(risk_score >= 85, false) AS requires_investigation
    FROM score_rows
),
scored AS (
    SELECT c.*, r.anomaly_score, r.ml_fraud_probability, r.risk_score, r.risk_category,
           r.flagged_for_review, r.requires_investigation
    FROM claims_master c JOIN risk r ON c.claim_id = r.claim_id
),
joined AS (
    SELECT s.*, p.customer_since, p.premium_tier, p.credit_score, p.age
    FROM scored s JOIN policyholders p ON p.customer_id = s.customer_id
),
banded AS (
    SELECT CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '30-45'
                WHEN age > 45 AND age <= 60 THEN '45-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS age_group,
           claim_type
    FROM joined)
SELECT age_group, claim_type, count(*) AS count FROM banded WHERE age_group IS NOT NULL
GROUP BY age_group, claim_type ORDER BY age_group, claim_type
