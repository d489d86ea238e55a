select * from (
    select sale_month, dealership_id, salesperson_id, total_revenue,
           cast(rank() over (partition by sale_month, dealership_id order by total_revenue desc) as integer)
               as revenue_rank
    from mart_sales_performance
) where revenue_rank <= 3
