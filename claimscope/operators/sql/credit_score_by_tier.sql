-- Box-plot statistics of credit scores per tier, one observation per claim.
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
obs AS (SELECT premium_tier, credit_score FROM joined WHERE premium_tier IS NOT NULL AND credit_score IS NOT NULL),
stats AS (
    SELECT premium_tier, count(*) AS n, min(credit_score) AS min,
           quantile_cont(credit_score, 0.25) AS q1, quantile_cont(credit_score, 0.5) AS median,
           quantile_cont(credit_score, 0.75) AS q3, max(credit_score) AS max
    FROM obs GROUP BY premium_tier)
SELECT s.premium_tier, s.n, s.min, s.q1, s.median, s.q3, s.max,
       min(o.credit_score) FILTER (WHERE o.credit_score >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(o.credit_score) FILTER (WHERE o.credit_score <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker
FROM stats s JOIN obs o ON o.premium_tier = s.premium_tier
GROUP BY s.premium_tier, s.n, s.min, s.q1, s.median, s.q3, s.max ORDER BY s.premium_tier
