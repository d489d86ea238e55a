"""The dealership check suite: 80 column checks plus the 8 business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.plans.rules import RULE_SEVERITY, business_rules
from forecourt.quality.checks import (
    ERROR,
    WARN,
    Check,
    check_accepted_values,
    check_not_null,
    check_positive_value,
    check_relationships,
    check_unique,
    check_valid_phone_format,
    custom_check,
    run_checks,
)

# Clean value sets the checks accept.
TITLE_STATUSES = ["clean", "salvage", "rebuilt"]
FINANCING_TYPES = ["cash", "finance", "lease"]

# Primary key of every checked model.
MODEL_KEYS = {
    "stg_dealerships": "dealership_id",
    "stg_salespeople": "salesperson_id",
    "stg_technicians": "technician_id",
    "stg_customers": "customer_id",
    "stg_leads": "lead_id",
    "stg_vehicles": "vehicle_id",
    "stg_sales_transactions": "transaction_id",
    "stg_parts": "part_id",
    "stg_service_orders": "service_order_id",
    "stg_service_line_items": "line_item_id",
    "stg_payments": "payment_id",
    "int_customer_dedup": "customer_id",
    "int_service_order_totals": "service_order_id",
    "int_vehicle_sale_status": "vehicle_id",
    "dim_dealerships": "dealership_id",
    "dim_salespeople": "salesperson_id",
    "dim_technicians": "technician_id",
    "dim_customers": "customer_id",
    "dim_vehicles": "vehicle_id",
    "dim_parts": "part_id",
    "fct_sales_transactions": "transaction_id",
    "fct_service_orders": "service_order_id",
    "fct_service_line_items": "line_item_id",
}

# What the checks read of each model; the two rollups have no checks.
CHECKED_COLUMNS = {
    "stg_dealerships": ["dealership_id"],
    "stg_salespeople": ["salesperson_id", "dealership_id"],
    "stg_technicians": ["technician_id", "dealership_id"],
    "stg_customers": ["customer_id", "email_cleaned", "is_valid_email", "is_valid_date_of_birth"],
    "stg_leads": ["lead_id", "customer_id"],
    "stg_vehicles": ["vehicle_id", "vin", "dealership_id", "title_status"],
    "stg_sales_transactions": ["transaction_id", "customer_id", "vehicle_id", "financing_type"],
    "stg_parts": ["part_id"],
    "stg_service_orders": ["service_order_id", "technician_id", "vehicle_id"],
    "stg_service_line_items": ["line_item_id", "service_order_id", "part_id", "quantity", "unit_price", "line_total"],
    "stg_payments": ["payment_id", "reference_type", "reference_id", "amount"],
    "int_customer_dedup": ["customer_id"],
    "int_service_order_totals": ["service_order_id"],
    "int_vehicle_sale_status": ["vehicle_id"],
    "dim_dealerships": ["dealership_id"],
    "dim_salespeople": ["salesperson_id", "phone"],
    "dim_technicians": ["technician_id"],
    "dim_customers": ["customer_id", "email", "is_valid_email", "phone"],
    "dim_vehicles": ["vehicle_id", "acquisition_date", "condition", "title_status", "status", "status_matches",
                     "is_valid_pricing", "is_duplicate_vin"],
    "dim_parts": ["part_id", "is_valid_pricing", "is_valid_quantity"],
    "fct_sales_transactions": ["transaction_id", "customer_id", "vehicle_id", "sale_date", "sale_price",
                               "financing_type", "sale_status"],
    "fct_service_orders": ["service_order_id", "technician_id", "started_at", "completed_at", "has_timestamp_anomaly",
                           "status", "total_amount"],
    "fct_service_line_items": ["line_item_id", "service_order_id", "part_id", "line_total", "is_valid_line"],
}


def dealership_checks(m: dict[str, DataFrame]) -> list[Check]:
    """All 88 checks over a dictionary of the 25 models."""
    checks: list[Check] = []

    def key(table: str) -> None:
        col = MODEL_KEYS[table]
        checks.append(check_unique(m[table], col, table))
        checks.append(check_not_null(m[table], col, table))

    def rel(table: str, col: str, parent: str, severity: str = ERROR, where=None) -> None:
        checks.append(check_relationships(m[table], col, m[parent], col, table, parent, severity, where))

    def accepted(table: str, col: str, values, severity: str = ERROR, where=None) -> None:
        checks.append(check_accepted_values(m[table], col, values, table, severity, where))

    key("stg_dealerships")
    key("stg_salespeople")
    rel("stg_salespeople", "dealership_id", "stg_dealerships")
    key("stg_technicians")
    rel("stg_technicians", "dealership_id", "stg_dealerships")
    key("stg_customers")
    accepted("stg_customers", "is_valid_email", [True], WARN, "email_cleaned is not null")
    accepted("stg_customers", "is_valid_date_of_birth", [True], WARN)
    key("stg_leads")
    rel("stg_leads", "customer_id", "stg_customers", WARN, "customer_id is not null")
    key("stg_vehicles")
    checks.append(check_not_null(m["stg_vehicles"], "vin", "stg_vehicles"))
    checks.append(check_unique(m["stg_vehicles"], "vin", "stg_vehicles", WARN))
    rel("stg_vehicles", "dealership_id", "stg_dealerships")
    accepted("stg_vehicles", "title_status", TITLE_STATUSES, WARN)
    key("stg_sales_transactions")
    rel("stg_sales_transactions", "customer_id", "stg_customers", WARN)
    rel("stg_sales_transactions", "vehicle_id", "stg_vehicles", WARN)
    accepted("stg_sales_transactions", "financing_type", FINANCING_TYPES)
    key("stg_parts")
    key("stg_service_orders")
    rel("stg_service_orders", "technician_id", "stg_technicians", WARN)
    rel("stg_service_orders", "vehicle_id", "stg_vehicles", WARN, "vehicle_id is not null")
    key("stg_service_line_items")
    rel("stg_service_line_items", "service_order_id", "stg_service_orders")
    rel("stg_service_line_items", "part_id", "stg_parts", WARN, "part_id is not null")
    key("stg_payments")
    checks.append(check_not_null(m["stg_payments"], "amount", "stg_payments"))

    key("int_customer_dedup")
    key("int_service_order_totals")
    key("int_vehicle_sale_status")

    key("dim_dealerships")
    key("dim_salespeople")
    checks.append(check_valid_phone_format(m["dim_salespeople"], "phone", "dim_salespeople"))
    key("dim_technicians")
    key("dim_customers")
    checks.append(check_valid_phone_format(m["dim_customers"], "phone", "dim_customers"))
    accepted("dim_customers", "is_valid_email", [True], WARN, "email is not null")
    key("dim_vehicles")
    accepted("dim_vehicles", "status_matches", [True], WARN)
    accepted("dim_vehicles", "is_valid_pricing", [True], WARN)
    accepted("dim_vehicles", "is_duplicate_vin", [False], WARN)
    key("dim_parts")
    accepted("dim_parts", "is_valid_pricing", [True], WARN)
    accepted("dim_parts", "is_valid_quantity", [True], WARN)
    key("fct_sales_transactions")
    rel("fct_sales_transactions", "customer_id", "dim_customers")
    rel("fct_sales_transactions", "vehicle_id", "dim_vehicles")
    checks.append(check_positive_value(m["fct_sales_transactions"], "sale_price", "fct_sales_transactions"))
    accepted("fct_sales_transactions", "financing_type", FINANCING_TYPES)
    key("fct_service_orders")
    rel("fct_service_orders", "technician_id", "dim_technicians")
    accepted("fct_service_orders", "has_timestamp_anomaly", [False], WARN)
    key("fct_service_line_items")
    rel("fct_service_line_items", "service_order_id", "fct_service_orders")
    rel("fct_service_line_items", "part_id", "dim_parts", ERROR, "part_id is not null")
    accepted("fct_service_line_items", "is_valid_line", [True], WARN)

    rule_tables = {
        "line_total_drift": "stg_service_line_items",
        "orphaned_sale_vehicles": "fct_sales_transactions",
        "sales_before_acquisition": "fct_sales_transactions",
        "overpaid_references": "stg_payments",
        "completed_before_started": "fct_service_orders",
        "unreconciled_order_totals": "fct_service_orders",
        "salvage_listed_as_certified": "dim_vehicles",
        "vehicles_sold_twice": "fct_sales_transactions",
    }
    for name, violations in business_rules(m).items():
        checks.append(custom_check(name, rule_tables[name], violations, RULE_SEVERITY[name]))
    return checks


def run_dealership_suite(models: dict[str, DataFrame]) -> DataFrame:
    """The 88-row check report over the models."""
    return run_checks(dealership_checks(models))
