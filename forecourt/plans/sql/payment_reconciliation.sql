with paid as (
    select reference_type, reference_id, count(*) as payment_rows,
           coalesce(sum(cast(amount as decimal(18,2))), 0) as total_paid
    from stg_payments
    group by reference_type, reference_id
),
totals as (
    select 'sale' as reference_type, transaction_id as reference_id, sale_price as reference_total
    from fct_sales_transactions
    union all
    select 'service', service_order_id, total_amount from fct_service_orders
),
j as (
    select p.*, t.reference_total, p.total_paid - cast(t.reference_total as decimal(18,2)) as d
    from paid p
    left join totals t on p.reference_type = t.reference_type and p.reference_id = t.reference_id
)
select reference_type, reference_id, payment_rows, cast(total_paid as double) as total_paid, reference_total,
       cast(d as double) as difference,
       case when reference_total is null then 'unknown_reference'
            when abs(d) <= 0.01 then 'matched'
            when d > 0 then 'overpaid'
            else 'underpaid' end as status
from j
