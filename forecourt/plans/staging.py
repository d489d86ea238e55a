"""Staging models: one per raw table, normalising formats.

Each is a lazy ``DataFrame -> DataFrame`` function. Only customers and
vehicles drop rows (exact re-entries under a new id); every other staging
model keeps its rows one for one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.operators import dedupe_keep_first, treat_repeated

# Misspellings fixed during staging, per column.
LEAD_CHANNEL_FIXES = {"referal": "referral"}
FINANCING_FIXES = {"leasee": "lease"}
# Vehicle make spellings (compared lower-cased, untrimmed) that map to one name.
MAKE_ALIASES = {"Toyota": ["toyota", "toyata"]}

# Raw columns that identify an exact customer re-entry (email is ignored).
CUSTOMER_REENTRY_KEYS = ["first_name", "last_name", "phone", "address", "city", "state", "zip", "date_of_birth"]
# Raw columns that identify an exact vehicle re-entry.
VEHICLE_REENTRY_KEYS = ["vin", "make", "model", "model_year", "acquisition_date", "dealership_id"]


def stg_dealerships(raw: DataFrame) -> DataFrame:
    """Raw dealerships with name renamed and state and phone cleaned."""
    return raw.select(
        "dealership_id",
        F.col("name").alias("dealership_name"),
        "address",
        "city",
        fx.clean_state("state").alias("state"),
        "zip",
        fx.clean_phone("phone").alias("phone"),
        "region",
    )


def stg_salespeople(raw: DataFrame) -> DataFrame:
    """Raw salespeople with phone cleaned and hire date parsed strictly."""
    return raw.select(
        "salesperson_id",
        "dealership_id",
        "first_name",
        "last_name",
        "email",
        fx.clean_phone("phone").alias("phone"),
        fx.to_date("hire_date").alias("hire_date"),
    )


def stg_technicians(raw: DataFrame) -> DataFrame:
    """Raw technicians with hire date parsed strictly."""
    return raw.select(
        "technician_id",
        "dealership_id",
        "first_name",
        "last_name",
        "certification_level",
        fx.to_date("hire_date").alias("hire_date"),
    )


def stg_customers(raw: DataFrame, as_of: date, repeated: DataFrame | None = None) -> DataFrame:
    """Drop exact re-entries (lowest id kept), then clean contact fields and dates.

    ``repeated`` may give the ``repeated_hashes`` of the re-entry keys, which saves shuffling the other rows.
    """
    kept = treat_repeated(raw, CUSTOMER_REENTRY_KEYS, repeated,
                          lambda df: dedupe_keep_first(df, CUSTOMER_REENTRY_KEYS, ["customer_id"]))
    dob = fx.parse_date("date_of_birth")
    return kept.select(
        "customer_id",
        "first_name",
        "last_name",
        fx.clean_email("email").alias("email_cleaned"),
        F.col("email").alias("email_raw"),
        fx.is_valid_email("email").alias("is_valid_email"),
        fx.clean_phone("phone").alias("phone"),
        "address",
        "city",
        fx.clean_state("state").alias("state"),
        "zip",
        dob.alias("date_of_birth"),
        fx.to_timestamp("created_at").alias("created_at"),
        fx.is_plausible_age(dob, as_of).alias("is_valid_date_of_birth"),
    )


def stg_leads(raw: DataFrame) -> DataFrame:
    """Raw leads with nullable customer id, cleaned channel and strict creation time."""
    return raw.select(
        "lead_id",
        fx.nullable_id("customer_id").alias("customer_id"),
        fx.normalize_category("source_channel", LEAD_CHANNEL_FIXES).alias("source_channel"),
        "campaign_name",
        fx.to_timestamp("created_at").alias("created_at"),
        "converted_flag",
    )


def stg_vehicles(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Drop exact re-entries (lowest id kept), then clean make, mileage and title status.

    ``repeated`` is as in ``stg_customers``.
    """
    kept = treat_repeated(raw, VEHICLE_REENTRY_KEYS, repeated,
                          lambda df: dedupe_keep_first(df, VEHICLE_REENTRY_KEYS, ["vehicle_id"]))
    return kept.select(
        "vehicle_id",
        "vin",
        fx.canonical_name("make", MAKE_ALIASES).alias("make"),
        "model",
        "model_year",
        "trim",
        "color",
        fx.extract_integer("mileage").alias("mileage"),
        "condition",
        fx.to_date("acquisition_date").alias("acquisition_date"),
        "list_price",
        "cost",
        "status",
        fx.normalize_category("title_status", blank_to_null=True).alias("title_status"),
        "dealership_id",
    )


def stg_sales_transactions(raw: DataFrame) -> DataFrame:
    """Raw sales with strict sale date, nullable trade-in id and cleaned financing type."""
    return raw.select(
        "transaction_id",
        "vehicle_id",
        "customer_id",
        "salesperson_id",
        "dealership_id",
        fx.to_date("sale_date").alias("sale_date"),
        "sale_price",
        fx.nullable_id("trade_in_vehicle_id").alias("trade_in_vehicle_id"),
        fx.normalize_category("financing_type", FINANCING_FIXES).alias("financing_type"),
        "sale_status",
    )


def stg_parts(raw: DataFrame) -> DataFrame:
    """Raw parts with one canonical part-number format."""
    return raw.select(
        "part_id",
        fx.clean_part_number("part_number").alias("part_number"),
        "part_name",
        "category",
        "unit_cost",
        "unit_price",
        "quantity_on_hand",
        "dealership_id",
    )


def stg_service_orders(raw: DataFrame) -> DataFrame:
    """Raw orders with nullable vehicle id, strict start and lenient completion time."""
    return raw.select(
        "service_order_id",
        fx.nullable_id("vehicle_id").alias("vehicle_id"),
        "customer_id",
        "technician_id",
        "dealership_id",
        fx.to_timestamp("started_at").alias("started_at"),
        fx.to_timestamp_lenient("completed_at").alias("completed_at"),
        "odometer_reading",
        "status",
        "total_amount",
    )


def stg_service_line_items(raw: DataFrame) -> DataFrame:
    """Raw lines with nullable part id and cleaned line type; recorded totals kept."""
    return raw.select(
        "line_item_id",
        "service_order_id",
        fx.nullable_id("part_id").alias("part_id"),
        fx.normalize_category("line_type").alias("line_type"),
        "description",
        "quantity",
        "unit_price",
        "line_total",
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Raw payments with payment date parsed strictly."""
    return raw.select(
        "payment_id",
        "reference_type",
        "reference_id",
        fx.to_date("payment_date").alias("payment_date"),
        "amount",
        "method",
    )
