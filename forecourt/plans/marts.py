"""Intermediate models, dimensions, facts and monthly rollups.

Each function composes the generic operators over its input DataFrames.
Where a model would join a derived view back to its own input (canonical
customer ids, vehicle sale status), the columns are added in place instead,
which saves a scan and a join; the keys are unique, so the rows are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.functions.money import line_amount
from forecourt.operators import (
    assign_canonical_id,
    cascade_drop,
    dedupe_keep_first,
    drop_orphans,
    flag_duplicates,
    flag_exists,
    monthly_rollup,
    null_orphans,
    reconcile_totals,
    recompute_total,
    repair_interval,
    treat_repeated,
)

# Cleaned contact fields that link staged customers as likely duplicates.
CUSTOMER_MATCH_KEYS = ["phone", "address", "city", "zip"]
# Business key of one sale booking; later copies are double bookings.
SALE_BOOKING_KEYS = ["vehicle_id", "customer_id", "sale_date"]
COMPLETED = "completed"


# ---------------------------------------------------------------- intermediate

def _linked_customers(customers: DataFrame, repeated: DataFrame | None) -> DataFrame:
    """Customers with canonical id and likely-duplicate flag; ``repeated`` may give the repeated hashes of the match keys."""
    return treat_repeated(
        customers, CUSTOMER_MATCH_KEYS, repeated,
        lambda df: assign_canonical_id(df, "customer_id", CUSTOMER_MATCH_KEYS, canonical="canonical_customer_id",
                                       flag="is_likely_duplicate"),
        {"canonical_customer_id": F.col("customer_id"), "is_likely_duplicate": F.lit(False)},
    )


def int_customer_dedup(stg_customers: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Each staged customer with the lowest id of its (phone, address, city, zip) group."""
    linked = _linked_customers(stg_customers.select("customer_id", *CUSTOMER_MATCH_KEYS), repeated)
    return linked.select("customer_id", "canonical_customer_id", "is_likely_duplicate")


def int_service_order_totals(stg_service_orders: DataFrame, stg_service_line_items: DataFrame) -> DataFrame:
    """Recorded order totals against the sum of all recorded line totals."""
    return reconcile_totals(
        stg_service_orders, stg_service_line_items, "service_order_id", "total_amount", "line_total", how="left"
    )


def _with_sale_status(stg_vehicles: DataFrame, stg_sales_transactions: DataFrame) -> DataFrame:
    completed = stg_sales_transactions.where(F.col("sale_status") == COMPLETED)
    flagged = flag_exists(stg_vehicles, "vehicle_id", completed, "vehicle_id", "__has_sale", spread_by=["vehicle_id"])
    corrected, matches = fx.correct_status(F.col("status"), F.col("__has_sale"))
    return flagged.withColumn("__actual_status", corrected).withColumn("__status_matches", matches)


def int_vehicle_sale_status(stg_vehicles: DataFrame, stg_sales_transactions: DataFrame) -> DataFrame:
    """Each staged vehicle's recorded status, corrected status and whether they agree."""
    v = _with_sale_status(stg_vehicles.select("vehicle_id", "status"), stg_sales_transactions)
    return v.select(
        "vehicle_id",
        F.col("status").alias("recorded_status"),
        F.col("__actual_status").alias("actual_sale_status"),
        F.col("__status_matches").alias("status_matches"),
    )


# ---------------------------------------------------------------- dimensions

def dim_dealerships(stg_dealerships: DataFrame) -> DataFrame:
    """The dealership dimension: staged dealerships as they are."""
    return stg_dealerships.select(
        "dealership_id", "dealership_name", "address", "city", "state", "zip", "phone", "region"
    )


def dim_salespeople(stg_salespeople: DataFrame) -> DataFrame:
    """The salesperson dimension: staged salespeople as they are."""
    return stg_salespeople.select(
        "salesperson_id", "dealership_id", "first_name", "last_name", "email", "phone", "hire_date"
    )


def dim_technicians(stg_technicians: DataFrame) -> DataFrame:
    """The technician dimension: staged technicians as they are."""
    return stg_technicians.select(
        "technician_id", "dealership_id", "first_name", "last_name", "certification_level", "hire_date"
    )


def dim_customers(stg_customers: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Staged customers with canonical id and likely-duplicate flag; email is the cleaned one."""
    return _linked_customers(stg_customers, repeated).select(
        "customer_id", "first_name", "last_name", F.col("email_cleaned").alias("email"), "is_valid_email",
        "phone", "address", "city", "state", "zip", "date_of_birth", "is_valid_date_of_birth", "created_at",
        "canonical_customer_id", "is_likely_duplicate",
    )


def dim_vehicles(
    stg_vehicles: DataFrame, stg_sales_transactions: DataFrame, repeated: DataFrame | None = None
) -> DataFrame:
    """Staged vehicles with corrected status, pricing flag and duplicate-VIN flag.

    ``repeated`` may give the repeated hashes of the VINs.
    """
    v = treat_repeated(stg_vehicles, ["vin"], repeated, lambda df: flag_duplicates(df, ["vin"], "is_duplicate_vin"),
                       {"is_duplicate_vin": F.lit(False)})
    v = _with_sale_status(v, stg_sales_transactions)
    return v.select(
        "vehicle_id", "vin", "make", "model", "model_year", "trim", "color", "mileage", "condition",
        "acquisition_date", "list_price", "cost",
        F.col("__actual_status").alias("status"),
        F.col("status").alias("recorded_status_raw"),
        F.col("__status_matches").alias("status_matches"),
        "title_status", "dealership_id",
        fx.is_valid_pricing("cost", "list_price").alias("is_valid_pricing"),
        "is_duplicate_vin",
    )


def dim_parts(stg_parts: DataFrame) -> DataFrame:
    """Staged parts with pricing and stock validity flags."""
    return stg_parts.select(
        "*",
        fx.is_valid_pricing("unit_cost", "unit_price").alias("is_valid_pricing"),
        fx.sign_flag("quantity_on_hand", allow_zero=True).alias("is_valid_quantity"),
    )


# ---------------------------------------------------------------- facts

def fct_sales_transactions(
    stg_sales_transactions: DataFrame, dim_customers: DataFrame, dim_vehicles: DataFrame
) -> DataFrame:
    """Positive prices, then one row per booking, then known customers and vehicles only."""
    cols = stg_sales_transactions.columns
    priced = stg_sales_transactions.where(F.col("sale_price") > 0)
    booked = dedupe_keep_first(priced, SALE_BOOKING_KEYS, ["transaction_id"])
    known = drop_orphans(booked, "customer_id", dim_customers, "customer_id")
    known = drop_orphans(known, "vehicle_id", dim_vehicles, "vehicle_id")
    return null_orphans(known, "trade_in_vehicle_id", dim_vehicles, "vehicle_id",
                        spread_by=["transaction_id"]).select(*cols)


def priced_lines(stg_service_line_items: DataFrame) -> DataFrame:
    """Lines with the total recomputed from quantity and price, and the validity flag."""
    return stg_service_line_items.withColumn(
        "line_total", line_amount("quantity", "unit_price").cast("double")
    ).withColumn("is_valid_line", fx.sign_flag("quantity", "unit_price"))


def fct_service_line_items(
    stg_service_line_items: DataFrame, stg_service_orders: DataFrame, dim_technicians: DataFrame,
    dim_parts: DataFrame,
) -> DataFrame:
    """Lines of orders with a known technician; unknown parts nulled; totals recomputed."""
    kept = cascade_drop(
        stg_service_line_items, "service_order_id", stg_service_orders, "service_order_id", "technician_id",
        dim_technicians, "technician_id",
    )
    kept = null_orphans(kept, "part_id", dim_parts, "part_id", spread_by=["line_item_id"])
    return priced_lines(kept)


def fct_service_orders(
    stg_service_orders: DataFrame, dim_technicians: DataFrame, service_lines: DataFrame
) -> DataFrame:
    """Orders with a known technician, impossible completions nulled, totals from valid lines.

    ``service_lines`` may be the line fact or ``priced_lines`` of the staged
    lines: only lines of kept orders reach the result, so both give the same
    totals, and the staged form skips a join.
    """
    orders = drop_orphans(stg_service_orders, "technician_id", dim_technicians, "technician_id")
    orders = repair_interval(orders, "started_at", "completed_at", "has_timestamp_anomaly").select(
        "service_order_id", "vehicle_id", "customer_id", "technician_id", "dealership_id", "started_at",
        "completed_at", "has_timestamp_anomaly", "odometer_reading", "status", "total_amount",
    )
    return recompute_total(
        orders, service_lines.select("service_order_id", "line_total", "is_valid_line"), "service_order_id",
        "line_total", F.col("is_valid_line"), "total_amount", "recorded_total_amount_raw",
    )


# ---------------------------------------------------------------- rollups

def mart_sales_performance(fct_sales_transactions: DataFrame) -> DataFrame:
    """Completed sales per month, dealership and salesperson: count, revenue, mean price."""
    completed = fct_sales_transactions.where(F.col("sale_status") == COMPLETED)
    return monthly_rollup(
        completed, fx.month_start("sale_date"), "sale_month", ["dealership_id", "salesperson_id"], "sale_price",
        "vehicles_sold", "total_revenue", "avg_sale_price",
    )


def mart_service_revenue(fct_service_orders: DataFrame) -> DataFrame:
    """Completed orders per month of start and dealership: count, revenue, mean value."""
    completed = fct_service_orders.where(F.col("status") == COMPLETED)
    return monthly_rollup(
        completed, fx.month_start_timestamp("started_at"), "service_month", ["dealership_id"], "total_amount",
        "service_orders_count", "total_service_revenue", "avg_order_value",
    )
