-- Claims above twice the mean amount with a weak indicator.
SELECT claim_id, claim_type, claim_amount, documentation_score, late_reporting_days, witness_present,
       police_report_filed, claim_frequency_90d AS recent_claims
FROM claims_master
WHERE claim_amount > 2 * (SELECT ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) FROM claims_master)
  AND coalesce(documentation_score < 70 OR late_reporting_days > 7
               OR (witness_present = 0 AND police_report_filed = 0), false)
ORDER BY claim_amount DESC, claim_id
