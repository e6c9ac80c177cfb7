-- Amount per processing day and the two flags.
SELECT claim_id, loaded_at, claim_amount / (processing_days + 1) AS amount_per_processing_day,
       CASE WHEN policy_age_days < 180 THEN 1 ELSE 0 END AS new_customer_flag,
       CASE WHEN documentation_score < 70 THEN 1 ELSE 0 END AS low_doc_score_flag
FROM claims_master
