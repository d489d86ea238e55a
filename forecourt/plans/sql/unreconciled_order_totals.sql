with sums as (
    select service_order_id, sum(cast(line_total as decimal(18,2))) as s
    from fct_service_line_items
    where is_valid_line
    group by service_order_id
)
select o.service_order_id, o.total_amount, cast(s.s as double) as line_item_sum
from fct_service_orders o
join sums s using (service_order_id)
where abs(cast(o.total_amount as decimal(18,2)) - s.s) > 0.01
