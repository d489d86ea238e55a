with o as (
    select service_order_id, vehicle_id, started_at, odometer_reading,
           lag(service_order_id) over w as previous_service_order_id,
           lag(odometer_reading) over w as previous_odometer_reading
    from stg_service_orders
    where vehicle_id is not null
    window w as (partition by vehicle_id order by started_at, service_order_id)
)
select * from o where odometer_reading < previous_odometer_reading
