"""Duplicate handling: keep one row per key, link or flag rows that share a key.

All three operators treat NULL as an ordinary key value, so rows whose keys
are all NULL form one group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.keys import null_safe_lookup


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key by ``order_by``; ties follow the order given.

    ``row_number() == 1`` lets Spark cut every group to one row on the map side
    before the shuffle, so a key held by a large share of the rows costs no
    more than any other.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rn = "__keep_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def group_stats(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Per key: the lowest id and the number of rows, aggregated map-side first."""
    return df.groupBy(*keys).agg(F.min(id_col).alias("__group_min"), F.count(F.lit(1)).alias("__group_size"))


def assign_canonical_id(
    df: DataFrame,
    id_col: str,
    match_keys: Sequence[str],
    canonical: str = "canonical_id",
    flag: str = "is_likely_duplicate",
) -> DataFrame:
    """Give every row its group's lowest id and flag groups with more than one row.

    Exact matching on ``match_keys`` (NULL equals NULL); nothing is merged.
    The group statistics are a partial-then-final aggregate, and the result is
    joined back on the keys, so a hot key never lands whole in one window task.
    """
    stats = group_stats(df, match_keys, id_col)
    out = null_safe_lookup(df, stats, match_keys)
    return (
        out.withColumn(canonical, F.col("__group_min"))
        .withColumn(flag, F.coalesce(F.col("__group_size") > 1, F.lit(False)))
        .drop("__group_min", "__group_size")
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag: str, id_col: str | None = None) -> DataFrame:
    """Flag every row that shares its key with another row."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__group_size"))
    out = null_safe_lookup(df, stats, keys)
    return out.withColumn(flag, F.coalesce(F.col("__group_size") > 1, F.lit(False))).drop("__group_size")


def repeated_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes of ``keys`` that several rows have; a row with any other hash is alone with its key."""
    hashes = df.select(F.xxhash64(*keys).alias("key_hash"))
    return hashes.groupBy("key_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key_hash")


def treat_repeated(
    df: DataFrame, keys: Sequence[str], repeated: DataFrame | None, treat: Callable[[DataFrame], DataFrame],
    alone: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``treat(df)`` for a treatment of rows that share ``keys``, without a shuffle of the rows that share theirs with none.

    ``repeated`` holds the ``repeated_hashes`` of ``df``, or is None to treat
    all rows alike; while it is small enough to be broadcast, only rows with
    these hashes are shuffled. ``alone`` gives the columns that ``treat`` adds
    to a row without companions.
    """
    if repeated is None:
        return treat(df)
    same = F.xxhash64(*[df[k] for k in keys]) == repeated["key_hash"]
    single = df.join(repeated, same, "left_anti").withColumns(dict(alone or {}))
    return treat(df.join(repeated, same, "left_semi")).unionByName(single)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Keys occurring more than once, with their row counts (NULL is a key)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
