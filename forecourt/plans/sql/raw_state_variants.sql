select state from (select distinct state from raw_customers)
order by cast(state as blob) nulls last
limit 12
