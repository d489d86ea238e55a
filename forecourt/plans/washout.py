"""The full profit of a sale: its own, and that of the vehicles it brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import cents
from forecourt.operators.chains import follow_chains
from forecourt.plans.marts import COMPLETED
from forecourt.session import reliable_checkpoint


def next_sales(deals: DataFrame) -> DataFrame:
    """Which sale follows each (traded-in vehicle, date): ``vehicle_id``, ``sale_date``, ``next_id``.

    It is the vehicle's first sale on a later day, the lowest id of that day.
    Sales and trade-ins are reduced to one row per vehicle and day before they
    are put in order, so no vehicle makes a large group.
    """
    dated = deals.where("sale_date is not null")
    sold = dated.groupBy("vehicle_id", "sale_date").agg(F.min("transaction_id").alias("sold_by"))
    traded = dated.where("trade_in_vehicle_id is not null").select(
        F.col("trade_in_vehicle_id").alias("vehicle_id"), "sale_date").distinct()
    later = Window.partitionBy("vehicle_id").orderBy(F.unix_date("sale_date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    first = F.min(F.when(F.col("sold_by").isNotNull(), F.struct("sale_date", "sold_by"))).over(later)
    days = sold.withColumn("traded", F.lit(False)).unionByName(traded.withColumn("traded", F.lit(True)), allowMissingColumns=True)
    return days.select("vehicle_id", "sale_date", "traded", first["sold_by"].alias("next_id")).where(
        "traded and next_id is not null").drop("traded")


def trade_in_washout(fct_sales_transactions: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Gross profit of each completed sale and of all sales that its trade-in leads to.

    A vehicle taken in part payment is sold later, perhaps for another trade-in,
    and so on; the deal is settled when one brings in no vehicle that is sold
    again. ``total_gross`` is NULL when a vehicle in the chain has no known cost.
    """
    sales = fct_sales_transactions.where(F.col("sale_status") == COMPLETED).select(
        "transaction_id", "vehicle_id", "sale_date", "trade_in_vehicle_id", cents("sale_price").alias("price"))
    costs = dim_vehicles.select("vehicle_id", cents("cost").alias("cost"))
    deals = reliable_checkpoint(sales.join(costs, "vehicle_id", "left").select("*", (F.col("price") - F.col("cost")).alias("gross")))
    linked = deals.join(next_sales(deals).withColumnRenamed("vehicle_id", "trade_in_vehicle_id"),
                        ["trade_in_vehicle_id", "sale_date"], "left")
    chains = follow_chains(
        linked.withColumns({"cents": F.coalesce((F.col("gross") * 100).cast("long"), F.lit(0).cast("long")),
                            "unknown": F.col("gross").isNull().cast("long")}),
        "transaction_id", "next_id", ["cents", "unknown"])
    ends = deals.select(F.col("transaction_id").alias("last"), F.col("trade_in_vehicle_id").alias("unsold_vehicle_id"))
    return deals.select("transaction_id", "gross").join(chains, "transaction_id").join(ends, "last").select(
        "transaction_id", F.col("gross").cast("double").alias("own_gross"), F.col("steps").alias("deals"),
        F.col("last").alias("last_transaction_id"),
        F.when(F.col("unknown") == 0, (F.col("cents") / 100)).alias("total_gross"), "unsold_vehicle_id")
