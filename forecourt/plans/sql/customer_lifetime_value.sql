with s as (
    select customer_id, count(*) as n, sum(cast(sale_price as decimal(18,2))) as rev
    from fct_sales_transactions where sale_status = 'completed' group by customer_id
),
o as (
    select customer_id, count(*) as n, sum(cast(total_amount as decimal(18,2))) as rev
    from fct_service_orders where status = 'completed' group by customer_id
)
select c.canonical_customer_id, count(*) as member_customers,
       cast(coalesce(sum(s.n), 0) as bigint) as completed_sales,
       cast(coalesce(sum(s.rev), 0) as double) as sales_revenue,
       cast(coalesce(sum(o.n), 0) as bigint) as service_orders,
       cast(coalesce(sum(o.rev), 0) as double) as service_revenue
from dim_customers c
left join s using (customer_id)
left join o using (customer_id)
group by c.canonical_customer_id
