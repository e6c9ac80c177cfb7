-- Headline counts and the labelled fraud rate.
SELECT (SELECT count(*) FROM policyholders) AS customers,
       count(*) AS claim_rows,
       count(DISTINCT claim_id) AS claims,
       ((count(*) FILTER (WHERE is_fraud))::DOUBLE * 100 / nullif((count(is_fraud))::DOUBLE, 0)) AS fraud_rate
FROM claims_master
