"""What changed between two builds of the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sources import TableStore, new_run_id

# Columns that identify a row of each mart.
MART_KEYS = {
    "dim_dealerships": ["dealership_id"],
    "dim_salespeople": ["salesperson_id"],
    "dim_technicians": ["technician_id"],
    "dim_customers": ["customer_id"],
    "dim_vehicles": ["vehicle_id"],
    "dim_parts": ["part_id"],
    "fct_sales_transactions": ["transaction_id"],
    "fct_service_line_items": ["line_item_id"],
    "fct_service_orders": ["service_order_id"],
    "mart_sales_performance": ["sale_month", "dealership_id", "salesperson_id"],
    "mart_service_revenue": ["service_month", "dealership_id"],
}


# Slots that the keys of a mart are hashed to; marks for all of them are two million rows, about 100 MB when broadcast.
SLOTS = 1 << 27


def _slot(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).alias("__slot")


def differing_slots(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Marks at the slots of all keys whose rows differ between two builds: a bit per slot, 64 to a ``__word``.

    Hashes of equal rows cancel out, so only a slot and a hash of each row are
    shuffled. Hashes skip NULLs, so these are hashed as flags too.
    """
    values = [F.col(c) for c in new.columns] + [F.isnull(c) for c in new.columns]

    def side(df: DataFrame, sign: int) -> DataFrame:
        # 48 bits leave room to add up the hashes of a slot.
        return df.select(_slot(keys), (F.shiftright(F.xxhash64(*values), 16) * F.lit(sign)).alias("__hash"))

    sums = side(old, -1).unionByName(side(new, 1)).groupBy("__slot").agg(F.sum("__hash").alias("__hash"))
    return (sums.where("__hash <> 0").groupBy(F.shiftright("__slot", 6).alias("__word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(__slot % 64)))").alias("__bits")))


def rows_at(df: DataFrame, keys: list[str], slots: DataFrame) -> DataFrame:
    """Rows whose keys are at marked slots, found without a shuffle."""
    placed = df.select("*", _slot(keys)).withColumn("__word", F.shiftright("__slot", 6))
    return placed.join(F.broadcast(slots), "__word").where("getbit(__bits, int(__slot % 64)) = 1").select(*df.columns)


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows added, removed or changed: keys, ``change``, and the row before and after.

    Both sides meet in one grouping by key, in which NULLs are equal.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*new.columns).alias(name))

    rows = side(old, "before").unionByName(side(new, "after"), allowMissingColumns=True)
    met = rows.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return met.where(~F.col("before").eqNullSafe(F.col("after"))).select(*keys, change.alias("change"), "before", "after")


def compare_builds(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Rows added, removed, changed and unchanged per mart; the changed ones are stored as ``changes_<mart>``.

    Whole rows are shuffled only where the builds differ.
    """
    run_id, counts = new_run_id(), []
    for name, keys in MART_KEYS.items():
        slots = differing_slots(old[name], new[name], keys)
        store.write(f"_slots_{name}", slots, run_id)
        slots = store.read_version(f"_slots_{name}", run_id, slots.schema)
        changes = changed_rows(*(rows_at(build[name], keys, slots) for build in (old, new)), keys)
        store.write(f"changes_{name}", changes, run_id)
        stored = store.read_version(f"changes_{name}", run_id, changes.schema)
        n = {r["change"]: r["count"] for r in stored.groupBy("change").count().collect()}
        added, removed, changed = (n.get(k, 0) for k in ("added", "removed", "changed"))
        counts.append((name, added, removed, changed, new[name].count() - added - changed))
    store.publish(run_id, {f"changes_{name}": None for name in MART_KEYS})
    return store.spark.createDataFrame(
        counts, "table_name string, added_rows bigint, removed_rows bigint, changed_rows bigint, unchanged_rows bigint")
