select
    dealership_id,
    name as dealership_name,
    address,
    city,
    case lower(trim(state, ' '))
        when 'california' then 'CA' when 'texas' then 'TX' when 'new york' then 'NY' when 'florida' then 'FL'
        when 'washington' then 'WA' when 'illinois' then 'IL' when 'colorado' then 'CO' when 'arizona' then 'AZ'
        else upper(trim(state, ' '))
    end as state,
    zip,
    case when length(digits) = 11 and left(digits, 1) = '1' then right(digits, 10) else digits end as phone,
    region
from (select *, regexp_replace(phone, '[^0-9]', '', 'g') as digits from raw_dealerships)
