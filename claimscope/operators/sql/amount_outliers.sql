-- Claims above their type's mean plus twice the population variance.
WITH stats AS (
    SELECT claim_type, ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) AS m,
           avg(claim_amount * claim_amount) - avg(claim_amount) * avg(claim_amount) AS v
    FROM claims_master GROUP BY claim_type)
SELECT c.claim_type, c.claim_id, c.claim_amount, s.m AS type_avg, c.claim_amount / s.m AS ratio_to_avg
FROM claims_master c JOIN stats s ON s.claim_type = c.claim_type
WHERE c.claim_amount > s.m + 2 * s.v
ORDER BY ratio_to_avg DESC, c.claim_id LIMIT 100
