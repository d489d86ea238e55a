"""Column profiles of any set of tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(name: str, dtype: str) -> Column:
    """A text that is equal for equal values; adding 0 turns -0.0 into 0.0."""
    return (F.col(name) + F.lit(0.0) if dtype in ("double", "float") else F.col(name)).cast("string")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, row, null, blank and distinct counts of every column, and how often its commonest value occurs.

    Each table is read once: its columns are turned into rows, counted per
    value on the map side, and then per column. Columns of empty tables have
    counts of 0.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame([(name, c, t) for name, df in tables.items() for c, t in df.dtypes],
                                    "table_name string, column_name string, data_type string")

    def profile(name: str, df: DataFrame) -> DataFrame:
        cells = F.inline(F.array(*(F.struct(
            F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), _as_text(c, t).alias("value")) for c, t in df.dtypes)))
        values = df.select(cells).groupBy("column_name", "data_type", "value").agg(F.count(F.lit(1)).alias("n"))
        known = F.col("value").isNotNull()
        blank = (F.col("data_type") == "string") & (F.trim("value") == "")

        def total(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

        return values.groupBy("column_name", "data_type").agg(
            F.sum("n").alias("row_count"), total(~known).alias("null_count"), total(blank).alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).cast("long").alias("top_count"),
        ).drop("data_type").withColumn("table_name", F.lit(name))

    found = reduce(DataFrame.unionByName, (profile(name, df) for name, df in tables.items()))
    return columns.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "data_type",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("row_count", "null_count", "blank_count", "distinct_count", "top_count")))
