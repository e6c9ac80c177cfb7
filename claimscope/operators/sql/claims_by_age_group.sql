-- Claim count and average amount per age band of the reports.
SELECT CASE WHEN p.age < 25 THEN '18-24' WHEN p.age < 35 THEN '25-34' WHEN p.age < 45 THEN '35-44'
            WHEN p.age < 55 THEN '45-54' WHEN p.age < 65 THEN '55-64' ELSE '65+' END AS age_group,
       count(*) AS claim_count, ((sum(round(c.claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(c.claim_amount), 0)) AS avg_claim
FROM claims_master c JOIN policyholders p ON p.customer_id = c.customer_id
GROUP BY age_group ORDER BY age_group
