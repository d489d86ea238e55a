"""The previous row of each row within its key, without sorting a hot key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.keys import null_safe_lookup


def previous_in_sequence(
    df: DataFrame, key: str, order: Sequence[str], carry: Mapping[str, str], bucket: Column
) -> DataFrame:
    """Add the ``carry`` columns of the row before each row within ``key``, ordered by ``order``.

    ``carry`` maps a column to the name its previous value gets. ``order``
    columns sort ascending, NULLs last, and must end in a unique column.
    ``bucket`` is a coarse value that never decreases along ``order`` and is
    NULL exactly when the first ``order`` column is (for a timestamp, its
    month). Rows are windowed per (key, bucket), so one key with a large
    share of the rows is spread over as many tasks as it has buckets. The
    first row of a bucket takes the last row of the key's nearest earlier
    bucket, found from one summary row per (key, bucket) computed by a
    map-side-combined aggregate.
    """
    tagged = df.withColumn("__bucket", bucket)
    sort = [F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(key, "__bucket").orderBy(*sort)
    within = tagged.select(
        "*", F.row_number().over(w).alias("__pos"), *[F.lag(c).over(w).alias(f"__lag_{c}") for c in carry]
    )
    summaries = tagged.groupBy(key, "__bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("__last")
    )
    wb = Window.partitionBy(key).orderBy(F.col("__bucket").asc_nulls_last())
    boundaries = summaries.select(key, "__bucket", F.lag("__last").over(wb).alias("__before"))
    joined = null_safe_lookup(within, boundaries, [key, "__bucket"])
    prev = {c: F.when(F.col("__pos") == 1, F.col(f"__before.{c}")).otherwise(F.col(f"__lag_{c}")) for c in carry}
    return joined.select(*df.columns, *[prev[c].alias(name) for c, name in carry.items()])


def running_sums(
    df: DataFrame, key: str, order: Sequence[str], values: Mapping[str, str], bucket: Column
) -> DataFrame:
    """Add, for each row, the sum of each ``values`` column over its key's rows up to and including it.

    ``values`` maps a column to the name of its running sum; ``order`` and
    ``bucket`` are as in ``previous_in_sequence``. Sums run per (key, bucket)
    and each bucket adds the totals of the key's earlier buckets, taken from
    one summary row per (key, bucket).
    """
    tagged = df.withColumn("__bucket", bucket)
    sort = [F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(key, "__bucket").orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = tagged.select("*", *[F.sum(c).over(w).alias(f"__in_{c}") for c in values])
    totals = tagged.groupBy(key, "__bucket").agg(*[F.sum(c).alias(f"__tot_{c}") for c in values])
    wb = (Window.partitionBy(key).orderBy(F.col("__bucket").asc_nulls_last())
          .rowsBetween(Window.unboundedPreceding, -1))
    before = totals.select(key, "__bucket", *[F.sum(f"__tot_{c}").over(wb).alias(f"__before_{c}") for c in values])
    joined = null_safe_lookup(within, before, [key, "__bucket"])
    return joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"__before_{c}"), F.lit(0)) + F.col(f"__in_{c}")).alias(name) for c, name in values.items()],
    )
