with kept as (
    select *
    from raw_customers
    qualify row_number() over (
        partition by first_name, last_name, phone, address, city, state, zip, date_of_birth
        order by customer_id) = 1
),
parsed as (
    select *, regexp_replace(phone, '[^0-9]', '', 'g') as digits,
        case
            when regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                then try_strptime(trim(date_of_birth, ' '), '%m/%d/%Y')::date
            when regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                then try_strptime(trim(date_of_birth, ' '), '%Y-%m-%d')::date
        end as dob
    from kept
)
select
    customer_id,
    first_name,
    last_name,
    case when email is null or email = '' then null else trim(lower(email), ' ') end as email_cleaned,
    email as email_raw,
    coalesce(regexp_full_match(email, '[^@ \t\n\f\r]+@[^@ \t\n\f\r]+[.][^@ \t\n\f\r]+'), false) as is_valid_email,
    case when length(digits) = 11 and left(digits, 1) = '1' then right(digits, 10) else digits end as phone,
    address,
    city,
    case lower(trim(state, ' '))
        when 'california' then 'CA' when 'texas' then 'TX' when 'new york' then 'NY' when 'florida' then 'FL'
        when 'washington' then 'WA' when 'illinois' then 'IL' when 'colorado' then 'CO' when 'arizona' then 'AZ'
        else upper(trim(state, ' '))
    end as state,
    zip,
    dob as date_of_birth,
    cast(created_at as timestamp) as created_at,
    (year(date '{as_of}') - year(dob)) between 16 and 100 as is_valid_date_of_birth
from parsed
