select
    transaction_id, vehicle_id, customer_id, salesperson_id, dealership_id,
    cast(sale_date as date) as sale_date,
    sale_price,
    cast(nullif(trade_in_vehicle_id, '') as bigint) as trade_in_vehicle_id,
    case trim(lower(financing_type), ' ') when 'leasee' then 'lease' else trim(lower(financing_type), ' ') end
        as financing_type,
    sale_status
from raw_sales_transactions
