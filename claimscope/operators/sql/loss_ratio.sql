with current as (select * from claims_master qualify row_number() over (partition by claim_id order by loaded_at desc) = 1),
days as (select customer_id, annual_premium, unnest(generate_series(greatest(term_start, date '2023-07-01'), least(term_end - 1, date '2025-06-30'), interval 1 day)) as day from policies),
earned as (select customer_id, sum(annual_premium / 365) as premium from days group by all),
paid as (select customer_id, sum(payout_amount) as payout from current
         where claim_status = 'Approved' and claim_date between date '2023-07-01' and date '2025-06-30' group by all)
select province, premium_tier, coalesce(sum(premium), 0) as earned_premium, coalesce(sum(payout), 0) as paid_claims,
       coalesce(sum(payout), 0) / nullif(coalesce(sum(premium), 0), 0) as loss_ratio
from policyholders left join earned using (customer_id) left join paid using (customer_id)
group by province, premium_tier
