-- Fraud indicators per province.
SELECT province, count(*) AS claims, avg(documentation_score) AS avg_doc_score,
       avg(late_reporting_days) AS avg_late_days,
       ((count(*) FILTER (WHERE police_report_filed = 0))::DOUBLE * 100 / nullif((count(*))::DOUBLE, 0)) AS no_police_pct,
       ((count(*) FILTER (WHERE witness_present = 0))::DOUBLE * 100 / nullif((count(*))::DOUBLE, 0)) AS no_witness_pct
FROM claims_master GROUP BY province ORDER BY avg_doc_score NULLS LAST, province NULLS FIRST
