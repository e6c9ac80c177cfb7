with current as (select * from claims_master qualify row_number() over (partition by claim_id order by loaded_at desc) = 1),
scored as (select is_fraud, claim_amount, round_even(coalesce(0.4::double * anomaly_score + 0.6::double * ml_fraud_probability, anomaly_score) * 10, 0) / 10 as risk_score
           from current join claim_scores using (claim_id) where is_fraud is not null)
select t::int as threshold, count(risk_score) as reviewed, count(*) filter (is_fraud) as frauds_caught,
       coalesce(count(*) filter (is_fraud) / nullif(count(risk_score), 0), 0) as precision,
       coalesce(count(*) filter (is_fraud) / nullif((select count(*) from scored where is_fraud), 0), 0) as recall,
       coalesce(round(sum(claim_amount) filter (is_fraud), 2), 0) as amount_caught
from range(101) r(t) left join scored on risk_score >= t
group by t order by t
