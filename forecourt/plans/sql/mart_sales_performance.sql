select
    cast(date_trunc('month', sale_date) as date) as sale_month,
    dealership_id,
    salesperson_id,
    count(*) as vehicles_sold,
    cast(sum(cast(sale_price as decimal(18,2))) as double) as total_revenue,
    cast(sign(sum(cast(sale_price as decimal(18,2))))
         * ((2 * abs(cast(sum(cast(sale_price as decimal(18,2))) * 100 as hugeint)) + count(*)) // (2 * count(*)))
         as double) / 100 as avg_sale_price
from fct_sales_transactions
where sale_status = 'completed'
group by all
