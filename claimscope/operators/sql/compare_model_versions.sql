-- Model versions against known fraud, counted pair by pair, and against the version before.
WITH cur AS (SELECT * FROM claims_master QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1),
s AS (SELECT claim_id, model_version, scored_at,
             round_even(CASE WHEN ml_fraud_probability IS NULL THEN anomaly_score ELSE 0.4 * anomaly_score + 0.6 * ml_fraud_probability END * 10, 0) / 10 AS risk
      FROM model_scores),
v AS (SELECT model_version, lag(model_version) OVER (ORDER BY min(scored_at), model_version) AS before, min(scored_at) AS since,
             count(*) AS scored, avg(risk) AS avg_risk_score, count(*) FILTER (WHERE risk >= 70) / count(*) AS flagged_share
      FROM s GROUP BY model_version),
lab AS (SELECT model_version, risk, is_fraud, count(*) AS n FROM s JOIN cur USING (claim_id) WHERE is_fraud IS NOT NULL GROUP BY ALL),
auc AS (SELECT f.model_version, sum(f.n * l.n * CASE WHEN f.risk > l.risk THEN 1 WHEN f.risk = l.risk THEN 0.5 ELSE 0 END) / sum(f.n * l.n) AS auc
        FROM lab f JOIN lab l ON f.model_version = l.model_version AND f.is_fraud AND NOT l.is_fraud GROUP BY ALL),
moves AS (SELECT a.model_version, count(*) AS n, avg(a.risk - b.risk) AS change, count(*) FILTER (WHERE (a.risk >= 70) <> (b.risk >= 70)) AS flags
          FROM s a JOIN v USING (model_version) JOIN s b ON a.claim_id = b.claim_id AND b.model_version = v.before GROUP BY ALL)
SELECT v.model_version, v.scored, v.avg_risk_score, v.flagged_share, auc.auc,
       CASE WHEN before IS NOT NULL THEN coalesce(moves.n, 0) END AS common_claims, round(moves.change, 4) AS avg_change,
       CASE WHEN before IS NOT NULL THEN coalesce(moves.flags, 0) END AS flag_changes
FROM v LEFT JOIN auc USING (model_version) LEFT JOIN moves USING (model_version)
ORDER BY since, v.model_version
