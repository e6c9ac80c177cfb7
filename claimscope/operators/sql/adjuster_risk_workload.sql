-- Per adjuster: claims, processing time, scored, flagged and investigation rows.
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
handled AS (SELECT adjuster_id, count(*) AS claims, avg(processing_days) AS avg_processing_time
            FROM claims_master GROUP BY adjuster_id),
sc AS (SELECT adjuster_id, count(*) AS scored, count(*) FILTER (WHERE flagged_for_review) AS flagged,
              count(*) FILTER (WHERE requires_investigation) AS investigation, ((sum(round(risk_score * 10)::BIGINT)::DOUBLE / 10) / nullif(count(risk_score), 0)) AS avg_risk_score
       FROM scored GROUP BY adjuster_id)
SELECT h.adjuster_id, h.claims, h.avg_processing_time, coalesce(s.scored, 0) AS scored,
       coalesce(s.flagged, 0) AS flagged, coalesce(s.investigation, 0) AS investigation, s.avg_risk_score
FROM handled h LEFT JOIN sc s ON s.adjuster_id IS NOT DISTINCT FROM h.adjuster_id
