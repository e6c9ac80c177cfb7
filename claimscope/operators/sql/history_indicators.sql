with current as (select * from claims_master qualify row_number() over (partition by claim_id order by loaded_at desc) = 1)
select c.claim_id, c.customer_id, c.claim_date, count(e.claim_id) as previous_claims,
       count(e.claim_id) filter (e.claim_date >= c.claim_date - 90) as claims_90d,
       any_value(c.claim_amount) / nullif(avg(e.claim_amount), 0) as amount_ratio
from current c left join current e on e.customer_id = c.customer_id and e.claim_date < c.claim_date
group by c.claim_id, c.customer_id, c.claim_date
