select 'raw_salespeople' as table_name, salesperson_id as record_id, 'hire_date' as column_name, hire_date as raw_value
from raw_salespeople where hire_date is not null and try_cast(hire_date as date) is null
union all select 'raw_technicians', technician_id, 'hire_date', hire_date
from raw_technicians where hire_date is not null and try_cast(hire_date as date) is null
union all select 'raw_customers', customer_id, 'created_at', created_at
from raw_customers where created_at is not null and try_cast(created_at as timestamp) is null
union all select 'raw_leads', lead_id, 'customer_id', customer_id
from raw_leads where nullif(customer_id, '') is not null and try_cast(customer_id as bigint) is null
union all select 'raw_leads', lead_id, 'created_at', created_at
from raw_leads where created_at is not null and try_cast(created_at as timestamp) is null
union all select 'raw_vehicles', vehicle_id, 'mileage', mileage
from raw_vehicles where mileage is not null and try_cast(regexp_replace(mileage, '[^0-9]', '', 'g') as integer) is null
union all select 'raw_vehicles', vehicle_id, 'acquisition_date', acquisition_date
from raw_vehicles where acquisition_date is not null and try_cast(acquisition_date as date) is null
union all select 'raw_sales_transactions', transaction_id, 'sale_date', sale_date
from raw_sales_transactions where sale_date is not null and try_cast(sale_date as date) is null
union all select 'raw_sales_transactions', transaction_id, 'trade_in_vehicle_id', trade_in_vehicle_id
from raw_sales_transactions
where nullif(trade_in_vehicle_id, '') is not null and try_cast(trade_in_vehicle_id as bigint) is null
union all select 'raw_service_orders', service_order_id, 'vehicle_id', vehicle_id
from raw_service_orders where nullif(vehicle_id, '') is not null and try_cast(vehicle_id as bigint) is null
union all select 'raw_service_orders', service_order_id, 'started_at', started_at
from raw_service_orders where started_at is not null and try_cast(started_at as timestamp) is null
union all select 'raw_service_line_items', line_item_id, 'part_id', part_id
from raw_service_line_items where nullif(part_id, '') is not null and try_cast(part_id as bigint) is null
union all select 'raw_payments', payment_id, 'payment_date', payment_date
from raw_payments where payment_date is not null and try_cast(payment_date as date) is null
