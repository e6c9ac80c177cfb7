-- Published overview figures.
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
)
SELECT (SELECT count(*) FROM claims_master) AS totalClaims,
       (SELECT count(*) FROM policyholders) AS totalCustomers,
       (SELECT round_even(coalesce((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100), 0), 2) FROM claims_master) AS totalClaimAmount,
       (SELECT round_even(coalesce((sum(round(payout_amount * 100)::BIGINT)::DOUBLE / 100), 0), 2) FROM claims_master) AS totalPayout,
       (SELECT round_even(coalesce(((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)), 0), 2) FROM claims_master) AS avgClaimAmount,
       (SELECT round_even(coalesce(avg(processing_days), 0), 1) FROM claims_master) AS avgProcessingDays,
       (SELECT round_even(coalesce(((count(*) FILTER (WHERE claim_status = 'Approved'))::DOUBLE * 100 / nullif((count(*))::DOUBLE, 0)), 0), 1)
          FROM claims_master) AS approvalRate,
       (SELECT count(*) FROM risk WHERE risk_category IN ('High', 'Critical')) AS highRiskCount,
       (SELECT round_even(coalesce((sum(round(CASE WHEN flagged_for_review THEN claim_amount END * 100)::BIGINT)::DOUBLE / 100), 0), 2) FROM scored)
          AS flaggedAmount
