"""Totals against their detail rows, and rollups, in exact cent arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import cents, exact_mean, money_sum

TOLERANCE = "0.01"


def sum_by_key(df: DataFrame, keys: Sequence[str] | str, amount: str, alias: str) -> DataFrame:
    """Exact money total per key, as a decimal column ``alias``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(money_sum(amount).alias(alias))


def within_tolerance(a: Column, b: Column, tolerance: str = TOLERANCE) -> Column:
    """``|a - b| <= tolerance`` on decimals, so one cent always reconciles."""
    return F.abs(a - b) <= F.lit(tolerance).cast("decimal(18,2)")


def reconcile_totals(
    header: DataFrame,
    detail: DataFrame,
    key: str,
    recorded: str,
    amount: str,
    tolerance: str = TOLERANCE,
    how: str = "left",
) -> DataFrame:
    """Each header's recorded total against the sum of its detail amounts.

    Returns key, recorded_total, calculated_total, total_variance and
    totals_reconcile. ``left`` treats a header without detail as 0; ``inner``
    skips it. The detail is aggregated before the join.
    """
    sums = sum_by_key(detail, key, amount, "__calc")
    joined = header.select(key, recorded).join(sums, key, how)
    calc = F.coalesce(F.col("__calc"), F.lit(0).cast("decimal(28,2)"))
    rec = cents(recorded)
    return joined.select(
        F.col(key),
        F.col(recorded).alias("recorded_total"),
        calc.cast("double").alias("calculated_total"),
        F.round(rec - calc, 2).cast("double").alias("total_variance"),
        within_tolerance(rec, calc, tolerance).alias("totals_reconcile"),
    )


def recompute_total(
    header: DataFrame, detail: DataFrame, key: str, amount: str, where: Column | None, total: str, raw: str
) -> DataFrame:
    """Replace a header total with the exact sum of its qualifying detail (0 if none).

    The original value is kept as ``raw``, in the position of ``total``.
    """
    lines = detail if where is None else detail.where(where)
    sums = sum_by_key(lines, key, amount, "__recomputed")
    out = header.join(sums, key, "left")
    new_total = F.coalesce(F.col("__recomputed"), F.lit(0).cast("decimal(28,2)")).cast("double")
    cols = []
    for c in header.columns:
        if c == total:
            cols += [new_total.alias(total), F.col(total).alias(raw)]
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def monthly_rollup(
    df: DataFrame,
    month: Column,
    month_name: str,
    dims: Sequence[str],
    amount: str,
    count_name: str,
    sum_name: str,
    mean_name: str,
) -> DataFrame:
    """Row count, exact sum and rounded mean per month and dimensions.

    Months without rows are absent; the mean is the sum over the row count.
    Spark computes it as a partial aggregate before the shuffle.
    """
    agg = df.groupBy(month.alias(month_name), *dims).agg(
        F.count(F.lit(1)).alias(count_name), money_sum(amount).alias("__sum")
    )
    return agg.select(
        month_name,
        *dims,
        count_name,
        F.col("__sum").cast("double").alias(sum_name),
        exact_mean(F.col("__sum"), F.col(count_name)).alias(mean_name),
    )
