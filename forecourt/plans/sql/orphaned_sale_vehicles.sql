select s.transaction_id, s.vehicle_id
from fct_sales_transactions s
where not exists (select 1 from dim_vehicles v where v.vehicle_id = s.vehicle_id)
