with sums as (
    select service_order_id, sum(cast(line_total as decimal(18,2))) as s
    from stg_service_line_items
    group by service_order_id
)
select
    o.service_order_id,
    o.total_amount as recorded_total,
    cast(coalesce(s.s, 0) as double) as calculated_total,
    cast(round(cast(o.total_amount as decimal(18,2)) - coalesce(s.s, 0), 2) as double) as total_variance,
    abs(cast(o.total_amount as decimal(18,2)) - coalesce(s.s, 0)) <= 0.01 as totals_reconcile
from stg_service_orders o
left join sums s using (service_order_id)
