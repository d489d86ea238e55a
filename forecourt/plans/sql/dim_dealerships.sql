select * from stg_dealerships
