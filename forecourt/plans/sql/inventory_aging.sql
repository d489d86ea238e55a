with a as (
    select dealership_id, make, acquisition_date, datediff('day', acquisition_date, date '{as_of}') as age
    from dim_vehicles
    where status = 'in_stock' and acquisition_date is not null
)
select dealership_id, make, count(*) as vehicles,
       cast(sign(sum(age)) * ((2 * abs(sum(age) * 100) + count(*)) // (2 * count(*))) as double) / 100 as mean_age_days,
       min(acquisition_date) as oldest_acquisition_date
from a group by all
