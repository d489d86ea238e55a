with c as (
    select customer_id as record_id,
           min(customer_id) over g as kept_id, count(*) over g as group_size
    from raw_customers
    window g as (partition by first_name, last_name, email, phone, address, city, state, zip, date_of_birth,
                 created_at)
),
v as (
    select vehicle_id as record_id, min(vehicle_id) over g as kept_id, count(*) over g as group_size
    from raw_vehicles
    window g as (partition by vin, make, model, model_year, "trim", color, mileage, condition, acquisition_date,
                 list_price, cost, status, title_status, dealership_id)
),
s as (
    select transaction_id as record_id, min(transaction_id) over g as kept_id, count(*) over g as group_size
    from raw_sales_transactions
    window g as (partition by vehicle_id, customer_id, salesperson_id, dealership_id, sale_date, sale_price,
                 trade_in_vehicle_id, financing_type, sale_status)
)
select 'raw_customers' as table_name, record_id, kept_id, group_size from c where record_id <> kept_id
union all select 'raw_vehicles', record_id, kept_id, group_size from v where record_id <> kept_id
union all select 'raw_sales_transactions', record_id, kept_id, group_size from s where record_id <> kept_id
