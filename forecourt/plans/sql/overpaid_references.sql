with paid as (
    select reference_type, reference_id, sum(cast(amount as decimal(18,2))) as total_paid
    from stg_payments
    group by reference_type, reference_id
),
totals as (
    select 'sale' as reference_type, transaction_id as reference_id, sale_price as reference_total
    from fct_sales_transactions
    union all
    select 'service', service_order_id, total_amount from fct_service_orders
)
select p.reference_type, p.reference_id, cast(p.total_paid as double) as total_paid, t.reference_total
from paid p
join totals t on p.reference_type = t.reference_type and p.reference_id = t.reference_id
where p.total_paid > cast(t.reference_total as decimal(18,2)) + 50
