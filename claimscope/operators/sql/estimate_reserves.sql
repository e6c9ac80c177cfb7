-- Chain ladder: claims as they stood at the end of every quarter up to 2025-06-30.
WITH ends AS (SELECT CAST(range AS DATE) AS next_day FROM range(DATE '2000-01-01', DATE '2025-07-02', INTERVAL 3 MONTH)),
stood AS (SELECT next_day, claim_id, arg_max(struct_pack(d := claim_date, s := claim_status, p := payout_amount), loaded_at) AS c
          FROM claims_master JOIN ends ON loaded_at < next_day GROUP BY ALL),
known AS (SELECT DISTINCT date_trunc('quarter', c.d) AS q FROM stood WHERE next_day = DATE '2025-07-01' AND c.d < next_day),
triangle AS (SELECT q, date_diff('quarter', q, next_day) - 1 AS age,
                    coalesce(sum(CASE WHEN c.s = 'Approved' AND date_trunc('quarter', c.d) = q THEN CAST(round(c.p * 100) AS BIGINT) END), 0) / 100 AS paid
             FROM known JOIN ends ON next_day > q LEFT JOIN stood USING (next_day) GROUP BY ALL),
factors AS (SELECT a.age, CASE WHEN sum(a.paid) = 0 THEN 1 ELSE sum(b.paid) / sum(a.paid) END AS factor
            FROM triangle a JOIN triangle b ON a.q = b.q AND b.age = a.age + 1 GROUP BY a.age),
latest AS (SELECT q, max(age) AS age, arg_max(paid, age) AS paid FROM triangle GROUP BY q),
grown AS (SELECT l.*, paid * coalesce((SELECT product(factor) FROM factors f WHERE f.age >= l.age), 1) AS ultimate FROM latest l)
SELECT year(q) || 'Q' || quarter(q) AS accident_quarter, CAST(age AS INTEGER) AS age, paid,
       round(ultimate, 2) AS ultimate, round(ultimate - paid, 2) AS reserve
FROM grown ORDER BY q
