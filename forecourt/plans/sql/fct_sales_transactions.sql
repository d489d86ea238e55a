with positive as (
    select * from stg_sales_transactions where sale_price > 0
),
booked as (
    select * from positive
    qualify row_number() over (partition by vehicle_id, customer_id, sale_date order by transaction_id) = 1
)
select
    b.transaction_id, b.vehicle_id, b.customer_id, b.salesperson_id, b.dealership_id, b.sale_date, b.sale_price,
    t.vehicle_id as trade_in_vehicle_id,
    b.financing_type, b.sale_status
from booked b
left join (select vehicle_id from dim_vehicles) t on b.trade_in_vehicle_id = t.vehicle_id
where b.customer_id in (select customer_id from dim_customers)
  and b.vehicle_id in (select vehicle_id from dim_vehicles)
