select 'raw_dealerships' as table_name, count(*) as row_count from raw_dealerships
union all select 'raw_salespeople', count(*) from raw_salespeople
union all select 'raw_technicians', count(*) from raw_technicians
union all select 'raw_customers', count(*) from raw_customers
union all select 'raw_leads', count(*) from raw_leads
union all select 'raw_vehicles', count(*) from raw_vehicles
union all select 'raw_sales_transactions', count(*) from raw_sales_transactions
union all select 'raw_parts', count(*) from raw_parts
union all select 'raw_service_orders', count(*) from raw_service_orders
union all select 'raw_service_line_items', count(*) from raw_service_line_items
union all select 'raw_payments', count(*) from raw_payments
