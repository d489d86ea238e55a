with last_visit as (
    select customer_id, dealership_id as last_dealership_id
    from fct_service_orders
    where started_at < date '{as_of}'
    qualify row_number() over (partition by customer_id order by started_at desc, service_order_id desc) = 1
),
v as (
    select customer_id, count(*) as service_visits, max(started_at) as last_visit
    from fct_service_orders where started_at < date '{as_of}' group by customer_id
),
p as (
    select customer_id, max(sale_date) as last_purchase
    from fct_sales_transactions where sale_status = 'completed' and sale_date < date '{as_of}' group by customer_id
)
select c.customer_id, l.last_dealership_id, v.service_visits, cast(v.last_visit as date) as last_visit,
       p.last_purchase
from dim_customers c
join v using (customer_id)
join last_visit l using (customer_id)
left join p using (customer_id)
where greatest(cast(v.last_visit as date), p.last_purchase) < date '{as_of}' - interval 12 month
