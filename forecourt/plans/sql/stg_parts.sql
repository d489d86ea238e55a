with s as (
    select *, upper(replace(replace(part_number, ' ', ''), '-', '')) as pn from raw_parts
)
select
    part_id,
    case when regexp_full_match(pn, '[A-Z]+[0-9]+') then regexp_replace(pn, '^([A-Z]+)([0-9]+)$', '\1-\2')
         else pn end as part_number,
    part_name, category, unit_cost, unit_price, quantity_on_hand, dealership_id
from s
