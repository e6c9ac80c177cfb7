-- Per customer: claims, amount, scored rows, top score and flagged rows.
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
filed AS (SELECT customer_id, count(*) AS claims, (sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_claimed
          FROM claims_master GROUP BY customer_id),
sc AS (SELECT customer_id, count(*) AS scored, max(risk_score) AS max_risk_score,
              count(*) FILTER (WHERE flagged_for_review) AS flagged
       FROM scored GROUP BY customer_id)
SELECT f.customer_id, f.claims, f.total_claimed, coalesce(s.scored, 0) AS scored, s.max_risk_score,
       coalesce(s.flagged, 0) AS flagged
FROM filed f LEFT JOIN sc s ON s.customer_id IS NOT DISTINCT FROM f.customer_id
