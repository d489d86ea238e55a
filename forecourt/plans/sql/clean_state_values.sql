select state from (select distinct state from dim_customers)
order by cast(state as blob) nulls last
limit 12
