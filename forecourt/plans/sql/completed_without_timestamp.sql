select r.service_order_id, r.dealership_id, s.started_at, r.completed_at as completed_at_raw
from raw_service_orders r
join stg_service_orders s using (service_order_id)
where r.status = 'completed' and s.completed_at is null
