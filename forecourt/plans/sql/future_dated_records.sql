select 'stg_salespeople' as table_name, 'hire_date' as column_name,
       count(*) filter (where cast(hire_date as timestamp) > timestamp '{as_of} 00:00:00') as future_rows
from stg_salespeople
union all select 'stg_technicians', 'hire_date',
       count(*) filter (where cast(hire_date as timestamp) > timestamp '{as_of} 00:00:00') from stg_technicians
union all select 'stg_customers', 'date_of_birth',
       count(*) filter (where cast(date_of_birth as timestamp) > timestamp '{as_of} 00:00:00') from stg_customers
union all select 'stg_customers', 'created_at',
       count(*) filter (where created_at > timestamp '{as_of} 00:00:00') from stg_customers
union all select 'stg_leads', 'created_at',
       count(*) filter (where created_at > timestamp '{as_of} 00:00:00') from stg_leads
union all select 'stg_vehicles', 'acquisition_date',
       count(*) filter (where cast(acquisition_date as timestamp) > timestamp '{as_of} 00:00:00') from stg_vehicles
union all select 'stg_sales_transactions', 'sale_date',
       count(*) filter (where cast(sale_date as timestamp) > timestamp '{as_of} 00:00:00') from stg_sales_transactions
union all select 'stg_service_orders', 'started_at',
       count(*) filter (where started_at > timestamp '{as_of} 00:00:00') from stg_service_orders
union all select 'stg_service_orders', 'completed_at',
       count(*) filter (where completed_at > timestamp '{as_of} 00:00:00') from stg_service_orders
union all select 'stg_payments', 'payment_date',
       count(*) filter (where cast(payment_date as timestamp) > timestamp '{as_of} 00:00:00') from stg_payments
