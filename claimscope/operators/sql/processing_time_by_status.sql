-- Processing-day statistics per status.
SELECT claim_status, avg(processing_days) AS avg_processing_days, min(processing_days) AS min_days,
       max(processing_days) AS max_days, count(*) AS claim_count
FROM claims_master GROUP BY claim_status
