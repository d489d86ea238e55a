with s as (
    select sale_month as month, dealership_id, sum(vehicles_sold) as vehicles_sold,
           sum(cast(total_revenue as decimal(18,2))) as sales_revenue, true as present
    from mart_sales_performance group by all
),
v as (
    select cast(service_month as date) as month, dealership_id, sum(service_orders_count) as service_orders,
           sum(cast(total_service_revenue as decimal(18,2))) as service_revenue
    from mart_service_revenue group by all
)
select case when s.present then s.month else v.month end as month,
       case when s.present then s.dealership_id else v.dealership_id end as dealership_id,
       cast(coalesce(s.vehicles_sold, 0) as bigint) as vehicles_sold,
       cast(coalesce(s.sales_revenue, 0) as double) as sales_revenue,
       cast(coalesce(v.service_orders, 0) as bigint) as service_orders,
       cast(coalesce(v.service_revenue, 0) as double) as service_revenue
from s full outer join v on s.month is not distinct from v.month and s.dealership_id is not distinct from v.dealership_id
