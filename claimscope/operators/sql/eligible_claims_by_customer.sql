with current as (select * from claims_master qualify row_number() over (partition by claim_id order by loaded_at desc) = 1)
select c.customer_id, bool_or(p.customer_id is not null) as known_customer, count(*) as uncovered_claims,
       count(*) filter (c.policy_type = 'Auto') as auto_claims, count(*) filter (c.policy_type = 'Home') as home_claims,
       coalesce(round(sum(c.claim_amount), 2), 0) as uncovered_amount
from current c left join policyholders p using (customer_id)
where not coalesce((c.policy_type = 'Auto' and p.has_auto_policy) or (c.policy_type = 'Home' and p.has_home_policy), false)
group by c.customer_id
