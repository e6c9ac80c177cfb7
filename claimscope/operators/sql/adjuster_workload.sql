-- The 20 adjusters with the most claims.
SELECT adjuster_id, count(*) AS claims_handled, ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) AS avg_claim_amount,
       avg(processing_days) AS avg_processing_time,
       count(*) FILTER (WHERE claim_status = 'Approved') AS approved_count,
       count(*) FILTER (WHERE claim_status = 'Denied') AS denied_count
FROM claims_master GROUP BY adjuster_id
ORDER BY claims_handled DESC, adjuster_id NULLS FIRST LIMIT 20
