-- Claim count and amount per year, quarter and claim type.
SELECT strftime(claim_date, '%Y') AS year, 'Q' || quarter(claim_date) AS quarter, claim_type,
       count(*) AS claims, (sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) AS total_amount
FROM claims_master GROUP BY ALL ORDER BY year, quarter, claim_type NULLS FIRST
