select * from stg_salespeople
