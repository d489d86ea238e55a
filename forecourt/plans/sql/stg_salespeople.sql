select
    salesperson_id, dealership_id, first_name, last_name, email,
    case when length(digits) = 11 and left(digits, 1) = '1' then right(digits, 10) else digits end as phone,
    cast(hire_date as date) as hire_date
from (select *, regexp_replace(phone, '[^0-9]', '', 'g') as digits from raw_salespeople)
