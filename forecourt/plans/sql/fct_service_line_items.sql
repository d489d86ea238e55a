select
    l.line_item_id, l.service_order_id,
    p.part_id,
    l.line_type, l.description, l.quantity, l.unit_price,
    cast(round(l.quantity * cast(l.unit_price as decimal(18,2)), 2) as double) as line_total,
    l.quantity > 0 and l.unit_price > 0 as is_valid_line
from stg_service_line_items l
left join (select part_id from dim_parts) p on l.part_id = p.part_id
where l.service_order_id in (
    select service_order_id from stg_service_orders
    where technician_id in (select technician_id from dim_technicians)
)
