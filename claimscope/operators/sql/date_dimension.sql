-- Calendar covering the claim dates.
WITH bounds AS (SELECT min(claim_date) AS s, max(claim_date) AS e FROM claims_master)
SELECT d::DATE AS date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       monthname(d) AS month_name, weekofyear(d)::INTEGER AS week, (isodow(d) - 1)::INTEGER AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM bounds, generate_series(bounds.s::TIMESTAMP, bounds.e::TIMESTAMP, INTERVAL 1 DAY) AS t(d)
