-- Customer figures of all scored rows, as of 2025-07-01.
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
tiers AS (SELECT premium_tier, count(*) AS n FROM joined WHERE premium_tier IS NOT NULL GROUP BY premium_tier)
SELECT coalesce(avg(datediff('day', customer_since, DATE '2025-07-01')), 0) AS avg_tenure_days,
       trunc(coalesce(avg(datediff('day', customer_since, DATE '2025-07-01')), 0) / 365)::INTEGER AS avg_tenure_years,
       coalesce(count(*)::DOUBLE / nullif(count(DISTINCT customer_id), 0), 0) AS claims_per_claimant,
       coalesce((SELECT premium_tier FROM tiers ORDER BY n DESC, premium_tier LIMIT 1), 'N/A') AS modal_tier,
       count(DISTINCT customer_id) AS claimants,
       coalesce(max(claim_date) >= DATE '2025-07-01' - INTERVAL 12 MONTH, false) AS recent_activity
FROM joined
