select
    cast(cast(date_trunc('month', started_at) as date) as timestamp) as service_month,
    dealership_id,
    count(*) as service_orders_count,
    cast(sum(cast(total_amount as decimal(18,2))) as double) as total_service_revenue,
    cast(sign(sum(cast(total_amount as decimal(18,2))))
         * ((2 * abs(cast(sum(cast(total_amount as decimal(18,2))) * 100 as hugeint)) + count(*)) // (2 * count(*)))
         as double) / 100 as avg_order_value
from fct_service_orders
where status = 'completed'
group by all
