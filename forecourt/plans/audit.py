"""Before-and-after audit previews: raw values next to their cleaned versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import cents
from forecourt.operators import duplicate_keys, preview, sum_by_key
from forecourt.plans.rules import unreconciled_order_totals

PHONE_SAMPLE = 8
STATE_SAMPLE = 12
VARIANCE_SAMPLE = 5
# Columns of the marts that the previews of cleaned values read.
AUDITED_COLUMNS = {
    "dim_customers": ["customer_id", "phone", "state"],
    "fct_service_orders": ["service_order_id", "total_amount"],
    "fct_service_line_items": ["service_order_id", "line_total", "is_valid_line"],
}


def raw_phone_sample(raw_customers: DataFrame) -> DataFrame:
    """The eight lowest-id raw customer phones, as typed."""
    return preview(raw_customers.select("customer_id", "phone"), PHONE_SAMPLE, ["customer_id"])


def raw_state_variants(raw_customers: DataFrame) -> DataFrame:
    """Distinct raw states; strings sort by their UTF-8 bytes, NULL last."""
    return preview(raw_customers.select("state").distinct(), STATE_SAMPLE, ["state"])


def raw_duplicate_vins(raw_vehicles: DataFrame) -> DataFrame:
    """Up to five raw VINs on more than one row, most repeated first."""
    dups = duplicate_keys(raw_vehicles, ["vin"], "row_count")
    return preview(dups, VARIANCE_SAMPLE, [F.col("row_count").desc(), F.col("vin").asc_nulls_last()])


def raw_total_variances(raw_service_orders: DataFrame, raw_service_line_items: DataFrame) -> DataFrame:
    """Up to five raw orders whose recorded total is more than a cent from their raw lines."""
    sums = sum_by_key(raw_service_line_items, "service_order_id", "line_total", "__line_sum")
    joined = raw_service_orders.select("service_order_id", "total_amount").join(sums, "service_order_id")
    diff = cents("total_amount") - F.col("__line_sum")
    off = joined.where(F.abs(diff) > F.lit("0.01").cast("decimal(18,2)")).select(
        "service_order_id",
        F.col("total_amount").alias("recorded_total"),
        F.col("__line_sum").cast("double").alias("line_item_sum"),
        F.round(diff, 2).alias("__variance"),
    )
    top = preview(off, VARIANCE_SAMPLE, [F.abs("__variance").desc(), F.col("service_order_id").asc()])
    return top.select("service_order_id", "recorded_total", "line_item_sum",
                      F.col("__variance").cast("double").alias("variance"))


def clean_phone_sample(dim_customers: DataFrame) -> DataFrame:
    """The eight lowest-id cleaned customer phones."""
    return preview(dim_customers.select("customer_id", "phone"), PHONE_SAMPLE, ["customer_id"])


def clean_state_values(dim_customers: DataFrame) -> DataFrame:
    """Up to twelve distinct cleaned customer states in byte order, NULL last."""
    return preview(dim_customers.select("state").distinct(), STATE_SAMPLE, ["state"])


def mart_total_variances(fct_service_orders: DataFrame, fct_service_line_items: DataFrame) -> DataFrame:
    """Up to five fact orders still unreconciled after repair, largest variance first."""
    off = unreconciled_order_totals(fct_service_orders, fct_service_line_items)
    diff = F.round(cents("total_amount") - cents("line_item_sum"), 2)
    off = off.withColumn("__variance", diff)
    top = preview(off, VARIANCE_SAMPLE, [F.abs("__variance").desc(), F.col("service_order_id").asc()])
    return top.select("service_order_id", "total_amount", "line_item_sum",
                      F.col("__variance").cast("double").alias("variance"))


def data_quality_audit(models: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """All previews in one long table: section, stage (before/after), position, key and value."""

    def section(df: DataFrame, name: str, stage: str, key: str, value) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            F.lit(stage).alias("stage"),
            F.col(key).cast("string").alias("item"),
            value.cast("string").alias("value"),
        )

    parts = [
        section(raw_phone_sample(raw["raw_customers"]), "phone", "before", "customer_id", F.col("phone")),
        section(clean_phone_sample(models["dim_customers"]), "phone", "after", "customer_id", F.col("phone")),
        section(raw_state_variants(raw["raw_customers"]), "state", "before", "state", F.col("state")),
        section(clean_state_values(models["dim_customers"]), "state", "after", "state", F.col("state")),
        section(raw_duplicate_vins(raw["raw_vehicles"]), "duplicate_vin", "before", "vin", F.col("row_count")),
        section(
            raw_total_variances(raw["raw_service_orders"], raw["raw_service_line_items"]),
            "order_total_variance", "before", "service_order_id", F.col("variance"),
        ),
        section(
            mart_total_variances(models["fct_service_orders"], models["fct_service_line_items"]),
            "order_total_variance", "after", "service_order_id", F.col("variance"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
