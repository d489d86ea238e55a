select 'dim_customers' as table_name, 'is_valid_email' as flag_name, count(*) as rows,
       count(*) filter (where is_valid_email) as true_count, count(*) filter (where not is_valid_email) as false_count,
       count(*) filter (where is_valid_email is null) as null_count from dim_customers
union all select 'dim_customers', 'is_valid_date_of_birth', count(*), count(*) filter (where is_valid_date_of_birth),
       count(*) filter (where not is_valid_date_of_birth), count(*) filter (where is_valid_date_of_birth is null)
       from dim_customers
union all select 'dim_customers', 'is_likely_duplicate', count(*), count(*) filter (where is_likely_duplicate),
       count(*) filter (where not is_likely_duplicate), count(*) filter (where is_likely_duplicate is null)
       from dim_customers
union all select 'dim_vehicles', 'status_matches', count(*), count(*) filter (where status_matches),
       count(*) filter (where not status_matches), count(*) filter (where status_matches is null) from dim_vehicles
union all select 'dim_vehicles', 'is_valid_pricing', count(*), count(*) filter (where is_valid_pricing),
       count(*) filter (where not is_valid_pricing), count(*) filter (where is_valid_pricing is null) from dim_vehicles
union all select 'dim_vehicles', 'is_duplicate_vin', count(*), count(*) filter (where is_duplicate_vin),
       count(*) filter (where not is_duplicate_vin), count(*) filter (where is_duplicate_vin is null) from dim_vehicles
union all select 'dim_parts', 'is_valid_pricing', count(*), count(*) filter (where is_valid_pricing),
       count(*) filter (where not is_valid_pricing), count(*) filter (where is_valid_pricing is null) from dim_parts
union all select 'dim_parts', 'is_valid_quantity', count(*), count(*) filter (where is_valid_quantity),
       count(*) filter (where not is_valid_quantity), count(*) filter (where is_valid_quantity is null) from dim_parts
union all select 'fct_service_line_items', 'is_valid_line', count(*), count(*) filter (where is_valid_line),
       count(*) filter (where not is_valid_line), count(*) filter (where is_valid_line is null)
       from fct_service_line_items
union all select 'fct_service_orders', 'has_timestamp_anomaly', count(*), count(*) filter (where has_timestamp_anomaly),
       count(*) filter (where not has_timestamp_anomaly), count(*) filter (where has_timestamp_anomaly is null)
       from fct_service_orders
union all select 'int_service_order_totals', 'totals_reconcile', count(*), count(*) filter (where totals_reconcile),
       count(*) filter (where not totals_reconcile), count(*) filter (where totals_reconcile is null)
       from int_service_order_totals
