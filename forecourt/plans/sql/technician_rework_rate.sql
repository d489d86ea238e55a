with o as (
    select service_order_id, vehicle_id, technician_id, started_at, status,
           lead(started_at) over (partition by vehicle_id order by started_at, service_order_id) as next_started_at
    from fct_service_orders
    where vehicle_id is not null and started_at is not null
)
select cast(date_trunc('month', started_at) as date) as service_month, technician_id,
       count(*) as completed_orders,
       count(*) filter (where next_started_at <= started_at + interval 30 days) as reworked_orders,
       (count(*) filter (where next_started_at <= started_at + interval 30 days)) / count(*) as rework_rate
from o where status = 'completed'
group by all
