"""Rows for a person to review: what the models drop, and what would fail a build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.operators import group_stats, null_safe_lookup
from forecourt.plans.marts import SALE_BOOKING_KEYS
from forecourt.plans.staging import CUSTOMER_REENTRY_KEYS, VEHICLE_REENTRY_KEYS
from forecourt.quality.checks import Check
from forecourt.sources.schemas import RAW_KEYS

REJECT_COLUMNS = ["table_name", "record_id", "reason", "kept_id"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reentry_rejects(raw: DataFrame, keys: list[str], id_col: str, table: str, reason: str) -> DataFrame:
    """Rows that lost the lowest-id rule on ``keys``, with the surviving id."""
    stats = group_stats(raw, keys, id_col).where(F.col("__group_size") > 1)
    joined = null_safe_lookup(raw.select(id_col, *keys), stats, keys, how="inner")
    return joined.where(F.col(id_col) != F.col("__group_min")).select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("record_id"), F.lit(reason).alias("reason"),
        F.col("__group_min").alias("kept_id"),
    )


def _reason_rows(df: DataFrame, table: str, id_col: str, reason: Column, kept: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("record_id"), reason.alias("reason"),
        (kept if kept is not None else F.lit(None).cast("long")).alias("kept_id"),
    ).where(F.col("reason").isNotNull())


def reject_report(raw: dict[str, DataFrame], models) -> DataFrame:
    """Every raw customer, vehicle, sale, order and line the models drop, with its first reason."""
    customers = _reentry_rejects(raw["raw_customers"], CUSTOMER_REENTRY_KEYS, "customer_id", "raw_customers",
                                 "duplicate_customer")
    vehicles = _reentry_rejects(raw["raw_vehicles"], VEHICLE_REENTRY_KEYS, "vehicle_id", "raw_vehicles",
                                "duplicate_vehicle")

    sales = models["stg_sales_transactions"].select("transaction_id", *SALE_BOOKING_KEYS, "sale_price")
    positive = F.col("sale_price") > 0
    bookings = group_stats(sales.where(positive), SALE_BOOKING_KEYS, "transaction_id").select(
        *SALE_BOOKING_KEYS, F.col("__group_min").alias("__booking_min")
    )
    customer_ids = models["dim_customers"].select(F.col("customer_id").alias("__known_customer"))
    vehicle_ids = models["dim_vehicles"].select(F.col("vehicle_id").alias("__known_vehicle"))
    s = null_safe_lookup(sales, bookings, SALE_BOOKING_KEYS)
    s = s.join(customer_ids, s["customer_id"] == customer_ids["__known_customer"], "left")
    s = s.join(vehicle_ids, s["vehicle_id"] == vehicle_ids["__known_vehicle"], "left")
    duplicate = F.col("transaction_id") != F.col("__booking_min")
    reason = (
        F.when(~F.coalesce(positive, F.lit(False)), F.lit("non_positive_price"))
        .when(duplicate, F.lit("duplicate_booking"))
        .when(F.col("__known_customer").isNull(), F.lit("unknown_customer"))
        .when(F.col("__known_vehicle").isNull(), F.lit("unknown_vehicle"))
    )
    kept = F.when(reason == "duplicate_booking", F.col("__booking_min"))
    sales_rejects = _reason_rows(s, "raw_sales_transactions", "transaction_id", reason, kept)

    techs = models["dim_technicians"].select(F.col("technician_id").alias("__known_tech"))
    orders = models["stg_service_orders"].select("service_order_id", "technician_id")
    o = orders.join(techs, orders["technician_id"] == techs["__known_tech"], "left")
    order_rejects = _reason_rows(o, "raw_service_orders", "service_order_id",
                                 F.when(F.col("__known_tech").isNull(), F.lit("unknown_technician")))

    kept_orders = o.where(F.col("__known_tech").isNotNull()).select(F.col("service_order_id").alias("__kept_order"))
    lines = models["stg_service_line_items"].select("line_item_id", "service_order_id")
    li = lines.join(kept_orders, lines["service_order_id"] == kept_orders["__kept_order"], "left_anti")
    line_rejects = _reason_rows(li, "raw_service_line_items", "line_item_id", F.lit("order_dropped"))

    return _union([customers, vehicles, sales_rejects, order_rejects, line_rejects]).select(*REJECT_COLUMNS)


def _date_fails(c: str) -> Column:
    return F.col(c).isNotNull() & ~fx.is_iso_date_text(c)


def _timestamp_fails(c: str) -> Column:
    return F.col(c).isNotNull() & ~fx.is_full_timestamp_text(c)


def _id_fails(c: str) -> Column:
    v = F.nullif(F.col(c), F.lit(""))
    return v.isNotNull() & v.try_cast("long").isNull()


def _int_digits_fail(c: str) -> Column:
    return F.col(c).isNotNull() & fx.digits_only(c).try_cast("int").isNull()


# The strict conversions staging applies, per raw table: (column, failure test).
STRICT_CONVERSIONS = {
    "raw_salespeople": [("hire_date", _date_fails)],
    "raw_technicians": [("hire_date", _date_fails)],
    "raw_customers": [("created_at", _timestamp_fails)],
    "raw_leads": [("customer_id", _id_fails), ("created_at", _timestamp_fails)],
    "raw_vehicles": [("mileage", _int_digits_fail), ("acquisition_date", _date_fails)],
    "raw_sales_transactions": [("sale_date", _date_fails), ("trade_in_vehicle_id", _id_fails)],
    "raw_service_orders": [("vehicle_id", _id_fails), ("started_at", _timestamp_fails)],
    "raw_service_line_items": [("part_id", _id_fails)],
    "raw_payments": [("payment_date", _date_fails)],
}


def raw_type_validation(raw: dict[str, DataFrame]) -> DataFrame:
    """Each raw value a strict staging conversion would reject: one scan per table."""
    parts = []
    for table, conversions in STRICT_CONVERSIONS.items():
        df = raw[table]
        failures = F.filter(
            F.array(*[
                F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_value"), test(col).alias("fails"))
                for col, test in conversions
            ]),
            lambda s: s["fails"],
        )
        parts.append(
            df.select(F.col(RAW_KEYS[table]).alias("record_id"), F.explode(failures).alias("f")).select(
                F.lit(table).alias("table_name"), "record_id", F.col("f.column_name").alias("column_name"),
                F.col("f.raw_value").alias("raw_value"),
            )
        )
    return _union(parts)


def check_failure_rows(checks: list[Check]) -> DataFrame:
    """The violating rows of every check, each as JSON tagged with its check, table and severity."""
    parts = [
        c.violations.select(
            F.lit(c.name).alias("check_name"), F.lit(c.table).alias("table_name"), F.lit(c.severity).alias("severity"),
            F.to_json(F.struct(*[F.col(x) for x in c.violations.columns])).alias("row_json"),
        )
        for c in checks
    ]
    return _union(parts)
