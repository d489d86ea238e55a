with l as (select distinct * from stg_leads)
select cast(date_trunc('month', created_at) as date) as lead_month, source_channel,
       count(distinct lead_id) as leads,
       count(distinct lead_id) filter (where converted_flag) as converted,
       (count(distinct lead_id) filter (where converted_flag)) / count(distinct lead_id) as conversion_rate
from l group by all
