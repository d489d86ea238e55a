"""Declared schemas of the eleven raw dealership tables.

Dirty dates, mileage and optional ids stay text; zip stays text so leading
zeros survive. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_dealerships": _schema(
        ("dealership_id", L), ("name", S), ("address", S), ("city", S), ("state", S), ("zip", S),
        ("phone", S), ("region", S),
    ),
    "raw_salespeople": _schema(
        ("salesperson_id", L), ("dealership_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("phone", S), ("hire_date", S),
    ),
    "raw_technicians": _schema(
        ("technician_id", L), ("dealership_id", L), ("first_name", S), ("last_name", S),
        ("certification_level", S), ("hire_date", S),
    ),
    "raw_customers": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S), ("address", S),
        ("city", S), ("state", S), ("zip", S), ("date_of_birth", S), ("created_at", S),
    ),
    "raw_leads": _schema(
        ("lead_id", L), ("customer_id", S), ("source_channel", S), ("campaign_name", S), ("created_at", S),
        ("converted_flag", B),
    ),
    "raw_vehicles": _schema(
        ("vehicle_id", L), ("vin", S), ("make", S), ("model", S), ("model_year", I), ("trim", S), ("color", S),
        ("mileage", S), ("condition", S), ("acquisition_date", S), ("list_price", D), ("cost", D), ("status", S),
        ("title_status", S), ("dealership_id", L),
    ),
    "raw_sales_transactions": _schema(
        ("transaction_id", L), ("vehicle_id", L), ("customer_id", L), ("salesperson_id", L), ("dealership_id", L),
        ("sale_date", S), ("sale_price", D), ("trade_in_vehicle_id", S), ("financing_type", S), ("sale_status", S),
    ),
    "raw_parts": _schema(
        ("part_id", L), ("part_number", S), ("part_name", S), ("category", S), ("unit_cost", D), ("unit_price", D),
        ("quantity_on_hand", I), ("dealership_id", L),
    ),
    "raw_service_orders": _schema(
        ("service_order_id", L), ("vehicle_id", S), ("customer_id", L), ("technician_id", L), ("dealership_id", L),
        ("started_at", S), ("completed_at", S), ("odometer_reading", I), ("status", S), ("total_amount", D),
    ),
    "raw_service_line_items": _schema(
        ("line_item_id", L), ("service_order_id", L), ("part_id", S), ("line_type", S), ("description", S),
        ("quantity", I), ("unit_price", D), ("line_total", D),
    ),
    "raw_payments": _schema(
        ("payment_id", L), ("reference_type", S), ("reference_id", L), ("payment_date", S), ("amount", D),
        ("method", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The id column of each raw table (its first column).
RAW_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}
