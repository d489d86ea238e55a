select
    service_order_id, total_amount, line_item_sum,
    cast(round(cast(total_amount as decimal(18,2)) - cast(line_item_sum as decimal(18,2)), 2) as double) as variance
from unreconciled_order_totals
order by abs(cast(total_amount as decimal(18,2)) - cast(line_item_sum as decimal(18,2))) desc, service_order_id
limit 5
