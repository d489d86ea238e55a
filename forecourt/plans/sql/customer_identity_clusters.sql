with recursive keys as (
    select customer_id, 'p:' || phone as k from dim_customers where phone is not null and phone <> ''
    union all
    select customer_id, 'e:' || email from dim_customers where email is not null and email <> ''
    union all
    select customer_id, 'a:' || address || chr(1) || city || chr(1) || zip
    from dim_customers where address is not null and city is not null and zip is not null
),
edges as (
    select distinct a.customer_id as src, b.customer_id as dst
    from keys a join keys b on a.k = b.k
),
reach(src, dst) as (
    select customer_id, customer_id from dim_customers
    union
    select r.src, e.dst from reach r join edges e on r.dst = e.src
),
comp as (
    select src as customer_id, min(dst) as cluster_id from reach group by src
)
select customer_id, cluster_id, count(*) over (partition by cluster_id) as cluster_size from comp
