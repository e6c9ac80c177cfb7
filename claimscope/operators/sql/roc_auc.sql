-- ROC AUC of stored probabilities against the labels (Mann-Whitney, ties one half).
WITH cur AS (SELECT * FROM claims_master QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1),
lab AS (SELECT c.is_fraud, s.ml_fraud_probability AS p
        FROM cur c JOIN claim_scores s ON s.claim_id = c.claim_id
        WHERE c.is_fraud IS NOT NULL AND s.ml_fraud_probability IS NOT NULL),
ranked AS (SELECT is_fraud, (rank() OVER (ORDER BY p) + count(*) OVER (PARTITION BY p) - 1
                             + rank() OVER (ORDER BY p)) / 2.0 AS avg_rank FROM lab),
t AS (SELECT count(*) FILTER (WHERE is_fraud) AS pos, count(*) FILTER (WHERE NOT is_fraud) AS neg,
             sum(avg_rank) FILTER (WHERE is_fraud) AS rank_sum FROM ranked)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rank_sum - pos * (pos + 1) / 2.0) / (pos::DOUBLE * neg) END AS auc,
       pos AS positives, neg AS negatives
FROM t
