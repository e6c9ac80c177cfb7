-- Per scoring run: means, band and flagged shares, and the change against the previous run.
WITH s AS (
    SELECT run_id, anomaly_score, ml_fraud_probability,
           round_even(CASE WHEN ml_fraud_probability IS NULL THEN anomaly_score
                           ELSE 0.4 * anomaly_score + 0.6 * ml_fraud_probability END * 10, 0) / 10 AS risk_score
    FROM claim_scores
),
r AS (
    SELECT *, CASE WHEN risk_score > 0 AND risk_score <= 25 THEN 'Low'
                   WHEN risk_score > 25 AND risk_score <= 50 THEN 'Medium'
                   WHEN risk_score > 50 AND risk_score <= 75 THEN 'High'
                   WHEN risk_score > 75 AND risk_score <= 100 THEN 'Critical' END AS risk_category
    FROM s
),
runs AS (
    SELECT run_id, count(*) AS scored, avg(anomaly_score) AS avg_anomaly_score,
           avg(ml_fraud_probability) AS avg_fraud_probability,
           (sum(round(risk_score * 10)::BIGINT)::DOUBLE / 10) / nullif(count(risk_score), 0) AS avg_risk_score,
           (count(*) FILTER (WHERE risk_category = 'Low'))::DOUBLE * 100 / count(*) AS low_share,
           (count(*) FILTER (WHERE risk_category = 'Medium'))::DOUBLE * 100 / count(*) AS medium_share,
           (count(*) FILTER (WHERE risk_category = 'High'))::DOUBLE * 100 / count(*) AS high_share,
           (count(*) FILTER (WHERE risk_category = 'Critical'))::DOUBLE * 100 / count(*) AS critical_share,
           (count(*) FILTER (WHERE risk_score >= 70))::DOUBLE * 100 / count(*) AS flagged_share
    FROM r GROUP BY run_id
)
SELECT *, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
       avg_risk_score - lag(avg_risk_score) OVER (ORDER BY run_id) AS avg_risk_change,
       critical_share - lag(critical_share) OVER (ORDER BY run_id) AS critical_share_change
FROM runs ORDER BY run_id
