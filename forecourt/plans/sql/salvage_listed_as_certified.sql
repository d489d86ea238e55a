select vehicle_id, title_status, condition, status
from dim_vehicles
where title_status = 'salvage' and condition = 'certified' and status = 'in_stock'
