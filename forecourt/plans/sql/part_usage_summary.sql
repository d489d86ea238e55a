select l.part_id, p.part_number, p.category, count(*) as line_count, cast(sum(l.quantity) as bigint) as total_quantity,
       cast(sum(cast(l.line_total as decimal(18,2))) as double) as revenue
from fct_service_line_items l
left join dim_parts p using (part_id)
where l.is_valid_line and l.part_id is not null
group by all
