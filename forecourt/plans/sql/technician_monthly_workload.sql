select cast(date_trunc('month', started_at) as date) as service_month, technician_id,
       count(*) as orders_completed,
       cast(sum(cast(total_amount as decimal(18,2))) as double) as revenue,
       avg(epoch_us(completed_at) - epoch_us(started_at)) / 3600000000.0 as mean_duration_hours
from fct_service_orders
where status = 'completed'
group by all
