with d as (
    select s.dealership_id, v.make, datediff('day', v.acquisition_date, s.sale_date) as days
    from fct_sales_transactions s
    join dim_vehicles v using (vehicle_id)
    where s.sale_status = 'completed' and s.sale_date is not null and v.acquisition_date is not null
)
select dealership_id, make, count(*) as sales,
       cast(sign(sum(days)) * ((2 * abs(sum(days) * 100) + count(*)) // (2 * count(*))) as double) / 100 as mean_days,
       cast(max(days) as integer) as max_days
from d group by all
