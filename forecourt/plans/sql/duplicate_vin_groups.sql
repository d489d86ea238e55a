select vin, count(*) as vehicle_count, list(vehicle_id order by vehicle_id) as vehicle_ids,
       count(distinct dealership_id) as dealership_count
from dim_vehicles
where vin is not null
group by vin
having count(*) > 1
