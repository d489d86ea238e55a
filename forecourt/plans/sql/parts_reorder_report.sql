with months as (
    select count(distinct date_trunc('month', started_at)) as n from fct_service_orders where started_at is not null
),
usage as (
    select part_id, cast(sum(quantity) as bigint) as total_quantity
    from fct_service_line_items
    where is_valid_line and part_id is not null
      and service_order_id in (select service_order_id from fct_service_orders)
    group by part_id
)
select u.part_id, p.part_number, p.dealership_id, p.quantity_on_hand, u.total_quantity,
       cast(round(cast(u.total_quantity as decimal(38,0)) / (select n from months), 2) as double) as avg_monthly_use,
       cast(round(cast(u.total_quantity as decimal(38,0)) / (select n from months) - p.quantity_on_hand, 2) as double)
           as shortfall
from usage u
join dim_parts p using (part_id)
where p.quantity_on_hand < cast(u.total_quantity as decimal(38,0)) / (select n from months)
