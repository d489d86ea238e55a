with c as (
    select customer_id as record_id,
           min(customer_id) over (partition by first_name, last_name, phone, address, city, state, zip,
                                  date_of_birth) as kept_id
    from raw_customers
),
v as (
    select vehicle_id as record_id,
           min(vehicle_id) over (partition by vin, make, model, model_year, acquisition_date, dealership_id) as kept_id
    from raw_vehicles
),
s as (
    select t.transaction_id, t.vehicle_id, t.customer_id, t.sale_price,
           case when t.sale_price > 0 then min(t.transaction_id) over (
               partition by t.sale_price > 0, t.vehicle_id, t.customer_id, t.sale_date) end as booking_min
    from stg_sales_transactions t
),
sr as (
    select transaction_id as record_id,
           case when not coalesce(sale_price > 0, false) then 'non_positive_price'
                when transaction_id <> booking_min then 'duplicate_booking'
                when customer_id not in (select customer_id from dim_customers) or customer_id is null
                    then 'unknown_customer'
                when vehicle_id not in (select vehicle_id from dim_vehicles) or vehicle_id is null
                    then 'unknown_vehicle'
           end as reason,
           case when sale_price > 0 and transaction_id <> booking_min then booking_min end as kept_id
    from s
),
o as (
    select service_order_id from stg_service_orders
    where technician_id in (select technician_id from dim_technicians)
)
select 'raw_customers' as table_name, record_id, 'duplicate_customer' as reason, kept_id from c
where record_id <> kept_id
union all select 'raw_vehicles', record_id, 'duplicate_vehicle', kept_id from v where record_id <> kept_id
union all select 'raw_sales_transactions', record_id, reason, kept_id from sr where reason is not null
union all select 'raw_service_orders', service_order_id, 'unknown_technician', null from stg_service_orders
where service_order_id not in (select service_order_id from o)
union all select 'raw_service_line_items', line_item_id, 'order_dropped', null from stg_service_line_items
where service_order_id not in (select service_order_id from o) or service_order_id is null
