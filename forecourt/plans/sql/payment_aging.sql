with refs as (
    select 'sale' as reference_type, transaction_id as reference_id, sale_date as reference_date,
           sale_price as reference_total
    from fct_sales_transactions where sale_status = 'completed'
    union all
    select 'service', service_order_id, cast(completed_at as date), total_amount
    from fct_service_orders where status = 'completed'
),
daily as (
    select reference_type, reference_id, payment_date,
           coalesce(sum(cast(amount as decimal(18,2))), 0) as paid_on_day
    from (select distinct on (payment_id) * from stg_payments where payment_date is not null)
    group by all
),
running as (
    select d.*, sum(paid_on_day) over (partition by reference_type, reference_id order by payment_date) as to_date
    from daily d
)
select r.reference_type, r.reference_id, r.reference_date, r.reference_total,
       cast(coalesce((select sum(paid_on_day) from daily d
                      where d.reference_type = r.reference_type and d.reference_id = r.reference_id), 0) as double)
           as total_paid,
       c.paid_in_full_date,
       cast(datediff('day', r.reference_date, c.paid_in_full_date) as integer) as days_to_paid,
       case when c.paid_in_full_date is not null then 'paid' else 'open' end as status
from refs r
left join (
    select x.reference_type, x.reference_id, min(x.payment_date) as paid_in_full_date
    from running x join refs y on x.reference_type = y.reference_type and x.reference_id = y.reference_id
    where x.to_date >= cast(y.reference_total as decimal(18,2)) - 0.01
    group by all
) c on r.reference_type = c.reference_type and r.reference_id = c.reference_id
