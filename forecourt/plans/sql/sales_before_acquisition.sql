select s.transaction_id, s.sale_date, v.acquisition_date
from fct_sales_transactions s
join dim_vehicles v on s.vehicle_id = v.vehicle_id
where s.sale_date < v.acquisition_date
