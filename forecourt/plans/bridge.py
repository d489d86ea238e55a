"""From recorded to published revenue, step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.functions.money import cents
from forecourt.plans.analytics import COMPLETED


def _steps(records: DataFrame, steps: dict[str, tuple]) -> DataFrame:
    """One row for each record and step that applies to it, with the step's amount."""
    listed = [F.when(applies, F.struct(F.lit(name).alias("step"), amount.cast("decimal(20,2)").alias("amount")))
              for name, (applies, amount) in steps.items()]
    return records.select("revenue_type", "month", "dealership_id", F.inline(F.array_compact(F.array(*listed))))


def revenue_bridge(models, rejects: DataFrame) -> DataFrame:
    """Why published revenue differs from what the source systems recorded, per month and dealership.

    Records that the facts leave out are taken off under the reason for which
    they were rejected, repaired order totals add their correction. In each
    month and dealership the steps before ``published`` add up to it.
    """
    reason = rejects.select(F.col("table_name"), F.col("record_id"), F.col("reason"))
    zero = F.lit(0).cast("decimal(18,2)")
    recorded, published = F.coalesce(cents("recorded"), zero), F.coalesce(cents("published"), zero)

    sales = (models["stg_sales_transactions"].where(F.col("sale_status") == COMPLETED)
             .join(reason.where("table_name = 'raw_sales_transactions'"), F.col("transaction_id") == F.col("record_id"), "left")
             .select(F.lit("sales").alias("revenue_type"), fx.month_start("sale_date").alias("month"), "dealership_id",
                     F.col("sale_price").alias("recorded"), F.col("sale_price").alias("published"), "reason"))
    orders = (models["stg_service_orders"].where(F.col("status") == COMPLETED)
              .join(models["fct_service_orders"].select(
                  "service_order_id", F.col("total_amount").alias("published"), F.lit(True).alias("kept")),
                  "service_order_id", "left")
              .select(F.lit("service").alias("revenue_type"), fx.month_start("started_at").alias("month"), "dealership_id",
                      F.col("total_amount").alias("recorded"), "published",
                      F.when(F.col("kept").isNull(), F.lit("unknown_technician")).alias("reason")))
    always, kept = F.lit(True), F.col("reason").isNull()
    out = {name: (F.col("reason") == name, -recorded) for name in (
        "non_positive_price", "duplicate_booking", "unknown_customer", "unknown_vehicle", "unknown_technician")}
    steps = {"recorded": (always, recorded), **out,
             "repaired_total": (kept & (recorded != published), published - recorded),
             "published": (kept, published)}
    return _steps(sales.unionByName(orders), steps).groupBy("revenue_type", "month", "dealership_id", "step").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("amount").cast("double").alias("amount"))
