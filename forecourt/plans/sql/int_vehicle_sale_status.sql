select vehicle_id, recorded_status,
       if(has_sale, 'sold', if(recorded_status = 'sold', 'in_stock', recorded_status)) as actual_sale_status,
       has_sale = (recorded_status = 'sold') as status_matches
from (
    select vehicle_id, status as recorded_status,
           vehicle_id in (select vehicle_id from stg_sales_transactions
                          where sale_status = 'completed' and vehicle_id is not null) as has_sale
    from stg_vehicles
)
