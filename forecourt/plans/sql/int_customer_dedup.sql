with groups as (
    select phone, address, city, zip, min(customer_id) as canonical_customer_id, count(*) as members
    from stg_customers
    group by phone, address, city, zip
)
select c.customer_id, g.canonical_customer_id, g.members > 1 as is_likely_duplicate
from stg_customers c
join groups g
  on c.phone is not distinct from g.phone
 and c.address is not distinct from g.address
 and c.city is not distinct from g.city
 and c.zip is not distinct from g.zip
