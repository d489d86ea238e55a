select
    service_order_id,
    cast(nullif(vehicle_id, '') as bigint) as vehicle_id,
    customer_id, technician_id, dealership_id,
    cast(started_at as timestamp) as started_at,
    case when regexp_full_match(completed_at,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?')
         then try_cast(completed_at as timestamp) end as completed_at,
    odometer_reading, status, total_amount
from raw_service_orders
