select cast(date_trunc('month', s.sale_date) as date) as sale_month, s.dealership_id, v.make,
       count(*) as sales,
       cast(sum(cast(s.sale_price as decimal(18,2))) as double) as revenue,
       cast(sum(cast(v.cost as decimal(18,2))) as double) as vehicle_cost,
       cast(sum(cast(s.sale_price as decimal(18,2)) - cast(v.cost as decimal(18,2))) as double) as gross_margin,
       count(*) filter (where s.sale_price < v.cost) as loss_sales
from fct_sales_transactions s
join dim_vehicles v using (vehicle_id)
where s.sale_status = 'completed'
group by all
