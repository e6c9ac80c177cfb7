-- Classification report of stored probabilities, fraud predicted above 50.
WITH cur AS (SELECT * FROM claims_master QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1),
lab AS (SELECT c.is_fraud, s.ml_fraud_probability AS p
        FROM cur c JOIN claim_scores s ON s.claim_id = c.claim_id
        WHERE c.is_fraud IS NOT NULL AND s.ml_fraud_probability IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE is_fraud AND p > 50) AS tp, count(*) FILTER (WHERE NOT is_fraud AND p > 50) AS fp,
             count(*) FILTER (WHERE is_fraud AND NOT p > 50) AS fn, count(*) FILTER (WHERE NOT is_fraud AND NOT p > 50) AS tn
      FROM lab),
m AS (SELECT *, tp + fp + fn + tn AS total,
             coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1
      FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce((tn + fp)::DOUBLE / nullif(total, 0), 0) AS w0, coalesce((tp + fn)::DOUBLE / nullif(total, 0), 0) AS w1
      FROM m)
SELECT 'Legitimate' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT 'Fraud', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn)::DOUBLE / nullif(total, 0), 0), total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total FROM f
