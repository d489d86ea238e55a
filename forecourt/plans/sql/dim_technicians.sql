select * from stg_technicians
