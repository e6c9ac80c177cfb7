-- Customers with at least five claim rows.
SELECT customer_id, count(*) AS claim_count, (sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_claimed,
       avg(documentation_score) AS avg_doc_score, max(claim_frequency_90d) AS max_recent_frequency
FROM claims_master GROUP BY customer_id HAVING count(*) >= 5 ORDER BY claim_count DESC, customer_id
