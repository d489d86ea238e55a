"""Business-rule checks on the dealership models.

Each returns its violating rows; an empty result passes. Severity is in
``RULE_SEVERITY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import cents, line_amount, money_sum
from forecourt.operators import find_orphans, resolve_polymorphic, sum_by_key

COMPLETED = "completed"
OVERPAYMENT_MARGIN = 50
CENT = "0.01"

RULE_SEVERITY = {
    "line_total_drift": "warn",
    "orphaned_sale_vehicles": "error",
    "sales_before_acquisition": "error",
    "overpaid_references": "warn",
    "completed_before_started": "error",
    "unreconciled_order_totals": "error",
    "salvage_listed_as_certified": "warn",
    "vehicles_sold_twice": "error",
}


def line_total_drift(stg_service_line_items: DataFrame) -> DataFrame:
    """Recorded line totals more than a cent from quantity times unit price."""
    expected = line_amount("quantity", "unit_price")
    drift = F.abs(cents("line_total") - expected) > F.lit(CENT).cast("decimal(18,2)")
    return stg_service_line_items.where(drift).select(
        "line_item_id", "quantity", "unit_price", "line_total", expected.cast("double").alias("expected_line_total")
    )


def orphaned_sale_vehicles(fct_sales_transactions: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Sales-fact rows whose vehicle id (NULL included) is not in the vehicle dimension."""
    return find_orphans(
        fct_sales_transactions.select("transaction_id", "vehicle_id"), "vehicle_id", dim_vehicles, "vehicle_id"
    )


def sales_before_acquisition(fct_sales_transactions: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Sales dated strictly before their vehicle's acquisition date."""
    sales = fct_sales_transactions.select("transaction_id", "vehicle_id", "sale_date")
    vehicles = dim_vehicles.select("vehicle_id", "acquisition_date")
    return (
        sales.join(vehicles, "vehicle_id")
        .where(F.col("sale_date") < F.col("acquisition_date"))
        .select("transaction_id", "sale_date", "acquisition_date")
    )


def payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Per referenced sale or order: payment rows and the exact paid total (decimal)."""
    return stg_payments.groupBy("reference_type", "reference_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), money_sum("amount").alias("__paid")
    )


def with_reference_total(
    paid: DataFrame, fct_sales_transactions: DataFrame, fct_service_orders: DataFrame
) -> DataFrame:
    """Add the mart total of what each payment group references (NULL if unknown)."""
    return resolve_polymorphic(
        paid,
        "reference_type",
        "reference_id",
        {
            "sale": (fct_sales_transactions, "transaction_id", "sale_price"),
            "service": (fct_service_orders, "service_order_id", "total_amount"),
        },
        "reference_total",
    )


def overpaid_references(
    stg_payments: DataFrame, fct_sales_transactions: DataFrame, fct_service_orders: DataFrame
) -> DataFrame:
    """Payment groups paying more than their mart total plus 50; aggregated before the lookup."""
    resolved = with_reference_total(payment_totals(stg_payments), fct_sales_transactions, fct_service_orders)
    over = F.col("__paid") > cents("reference_total") + F.lit(OVERPAYMENT_MARGIN)
    return resolved.where(F.col("reference_total").isNotNull() & over).select(
        "reference_type", "reference_id", F.col("__paid").cast("double").alias("total_paid"), "reference_total"
    )


def completed_before_started(fct_service_orders: DataFrame) -> DataFrame:
    """Fact orders whose completion precedes their start."""
    return fct_service_orders.where(F.col("completed_at") < F.col("started_at")).select(
        "service_order_id", "started_at", "completed_at"
    )


def unreconciled_order_totals(fct_service_orders: DataFrame, fct_service_line_items: DataFrame) -> DataFrame:
    """Orders whose total is more than a cent from the sum of their valid lines."""
    sums = sum_by_key(fct_service_line_items.where(F.col("is_valid_line")), "service_order_id", "line_total",
                      "__line_sum")
    joined = fct_service_orders.select("service_order_id", "total_amount").join(sums, "service_order_id")
    off = F.abs(cents("total_amount") - F.col("__line_sum")) > F.lit(CENT).cast("decimal(18,2)")
    return joined.where(off).select(
        "service_order_id", "total_amount", F.col("__line_sum").cast("double").alias("line_item_sum")
    )


def salvage_listed_as_certified(dim_vehicles: DataFrame) -> DataFrame:
    """In-stock certified vehicles carrying a salvage title."""
    cond = (F.col("title_status") == "salvage") & (F.col("condition") == "certified") & (F.col("status") == "in_stock")
    return dim_vehicles.where(cond).select("vehicle_id", "title_status", "condition", "status")


def vehicles_sold_twice(fct_sales_transactions: DataFrame) -> DataFrame:
    """Vehicle ids with more than one completed sale in the sales fact."""
    completed = fct_sales_transactions.where(F.col("sale_status") == COMPLETED)
    return (
        completed.groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("completed_sale_count"))
        .where(F.col("completed_sale_count") > 1)
    )


def business_rules(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight rules over a model dictionary, by name."""
    m = models
    return {
        "line_total_drift": line_total_drift(m["stg_service_line_items"]),
        "orphaned_sale_vehicles": orphaned_sale_vehicles(m["fct_sales_transactions"], m["dim_vehicles"]),
        "sales_before_acquisition": sales_before_acquisition(m["fct_sales_transactions"], m["dim_vehicles"]),
        "overpaid_references": overpaid_references(
            m["stg_payments"], m["fct_sales_transactions"], m["fct_service_orders"]
        ),
        "completed_before_started": completed_before_started(m["fct_service_orders"]),
        "unreconciled_order_totals": unreconciled_order_totals(m["fct_service_orders"], m["fct_service_line_items"]),
        "salvage_listed_as_certified": salvage_listed_as_certified(m["dim_vehicles"]),
        "vehicles_sold_twice": vehicles_sold_twice(m["fct_sales_transactions"]),
    }
