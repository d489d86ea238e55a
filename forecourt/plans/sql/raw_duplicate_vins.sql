select vin, count(*) as row_count
from raw_vehicles
group by vin
having count(*) > 1
order by row_count desc, cast(vin as blob) nulls last
limit 5
