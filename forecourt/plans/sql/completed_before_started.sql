select service_order_id, started_at, completed_at
from fct_service_orders
where completed_at < started_at
