select
    line_item_id, service_order_id,
    cast(nullif(part_id, '') as bigint) as part_id,
    trim(lower(line_type), ' ') as line_type,
    description, quantity, unit_price, line_total
from raw_service_line_items
