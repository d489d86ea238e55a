select
    *,
    unit_cost > 0 and unit_price > 0 and unit_price >= unit_cost as is_valid_pricing,
    quantity_on_hand >= 0 as is_valid_quantity
from stg_parts
