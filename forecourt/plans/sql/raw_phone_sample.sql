select customer_id, phone from raw_customers order by customer_id limit 8
