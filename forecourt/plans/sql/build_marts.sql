select 'dim_dealerships' as table_name, count(*) as row_count from dim_dealerships
union all select 'dim_salespeople', count(*) from dim_salespeople
union all select 'dim_technicians', count(*) from dim_technicians
union all select 'dim_customers', count(*) from dim_customers
union all select 'dim_vehicles', count(*) from dim_vehicles
union all select 'dim_parts', count(*) from dim_parts
union all select 'fct_sales_transactions', count(*) from fct_sales_transactions
union all select 'fct_service_line_items', count(*) from fct_service_line_items
union all select 'fct_service_orders', count(*) from fct_service_orders
union all select 'mart_sales_performance', count(*) from mart_sales_performance
union all select 'mart_service_revenue', count(*) from mart_service_revenue
