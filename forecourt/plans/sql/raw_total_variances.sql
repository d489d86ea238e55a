with sums as (
    select service_order_id, sum(cast(line_total as decimal(18,2))) as s
    from raw_service_line_items
    group by service_order_id
)
select
    o.service_order_id,
    o.total_amount as recorded_total,
    cast(s.s as double) as line_item_sum,
    cast(round(cast(o.total_amount as decimal(18,2)) - s.s, 2) as double) as variance
from raw_service_orders o
join sums s using (service_order_id)
where abs(cast(o.total_amount as decimal(18,2)) - s.s) > 0.01
order by abs(cast(o.total_amount as decimal(18,2)) - s.s) desc, o.service_order_id
limit 5
