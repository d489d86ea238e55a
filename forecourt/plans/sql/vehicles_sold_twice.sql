select vehicle_id, count(*) as completed_sale_count
from fct_sales_transactions
where sale_status = 'completed'
group by vehicle_id
having count(*) > 1
