select
    c.customer_id, c.first_name, c.last_name, c.email_cleaned as email, c.is_valid_email, c.phone, c.address,
    c.city, c.state, c.zip, c.date_of_birth, c.is_valid_date_of_birth, c.created_at,
    d.canonical_customer_id, d.is_likely_duplicate
from stg_customers c
left join int_customer_dedup d using (customer_id)
