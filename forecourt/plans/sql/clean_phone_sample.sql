select customer_id, phone from dim_customers order by customer_id limit 8
