with valid_sums as (
    select service_order_id, sum(cast(line_total as decimal(18,2))) as s
    from fct_service_line_items
    where is_valid_line
    group by service_order_id
)
select
    o.service_order_id, o.vehicle_id, o.customer_id, o.technician_id, o.dealership_id, o.started_at,
    case when o.completed_at < o.started_at then null else o.completed_at end as completed_at,
    o.completed_at < o.started_at as has_timestamp_anomaly,
    o.odometer_reading, o.status,
    cast(coalesce(v.s, 0) as double) as total_amount,
    o.total_amount as recorded_total_amount_raw
from stg_service_orders o
left join valid_sums v using (service_order_id)
where o.technician_id in (select technician_id from dim_technicians)
