-- Weekend against weekday filings.
SELECT CASE WHEN weekend_filing = 1 THEN 'Weekend' ELSE 'Weekday' END AS filing_day, count(*) AS claim_count,
       ((sum(round(claim_amount * 100)::BIGINT)::DOUBLE / 100) / nullif(count(claim_amount), 0)) AS avg_amount, avg(documentation_score) AS avg_doc_score,
       ((count(*) FILTER (WHERE police_report_filed = 1))::DOUBLE * 100 / nullif((count(*))::DOUBLE, 0)) AS police_report_pct
FROM claims_master GROUP BY filing_day
