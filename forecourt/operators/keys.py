"""Referential repair: drop, null out, flag or find rows by their foreign keys.

Existence tests are semi and anti joins, which never multiply rows. Lookups
that keep every row are left joins to a de-duplicated key set. Rows whose key
is NULL can never match, yet a shuffle would send them all to one task; they
are spread over the partitions by a hash of the row and excluded from
matching by the join condition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPREAD_BUCKETS = 1 << 20


def _spread_key(df: DataFrame, fk: str, spread_by: Sequence[str] | None) -> Column:
    """The key, or for NULL keys a row-hash value in a range no real key is matched from.

    The hash is deterministic, so a recomputed task sends every row to the
    same partition again.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in (spread_by or df.columns)])
    return F.coalesce(F.col(fk), F.lit(-1) - F.pmod(row_hash, F.lit(_SPREAD_BUCKETS)))


def keyed_lookup(
    df: DataFrame, lookup: DataFrame, fk: str, key: str, how: str = "left", spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Join ``lookup`` (unique in ``key``) to ``df`` on ``df[fk] == lookup[key]``.

    NULL foreign keys are spread over partitions by a hash of ``spread_by``
    (the row's id, when there is one; all columns otherwise) and never match.
    """
    tmp = "__spread_key"
    lk = "__lookup_key"
    right = lookup.withColumnRenamed(key, lk)
    left = df.withColumn(tmp, _spread_key(df, fk, spread_by))
    cond = (left[tmp] == right[lk]) & left[fk].isNotNull()
    return left.join(right, cond, how).drop(tmp)


def drop_orphans(df: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Keep rows whose key is non-NULL and present in the parent."""
    keys = parent.select(F.col(pk).alias("__parent_key"))
    return df.join(keys, df[fk] == keys["__parent_key"], "left_semi")


def cascade_drop(
    child: DataFrame, fk: str, parent: DataFrame, parent_pk: str, parent_fk: str, grandparent: DataFrame, grand_pk: str
) -> DataFrame:
    """Keep child rows whose parent exists and itself points at an existing grandparent."""
    kept_parents = drop_orphans(parent.select(parent_pk, parent_fk), parent_fk, grandparent, grand_pk)
    return drop_orphans(child, fk, kept_parents, parent_pk)


def null_orphans(
    df: DataFrame, fk: str, parent: DataFrame, pk: str, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep every row, but NULL an optional key that has no parent."""
    cols = df.columns
    keys = parent.select(F.col(pk).alias("__parent_key")).distinct()
    joined = keyed_lookup(df, keys, fk, "__parent_key", spread_by=spread_by)
    return joined.select(*[F.col("__lookup_key").alias(fk) if c == fk else F.col(c) for c in cols])


def flag_exists(
    df: DataFrame, fk: str, other: DataFrame, other_key: str, flag: str, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Add a never-NULL flag: does ``other`` have at least one row with this key."""
    keys = other.select(F.col(other_key).alias("__exists_key")).distinct().withColumn("__exists", F.lit(True))
    joined = keyed_lookup(df, keys, fk, "__exists_key", spread_by=spread_by)
    return joined.withColumn(flag, F.coalesce(F.col("__exists"), F.lit(False))).drop("__exists", "__lookup_key")


def find_orphans(df: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows with no parent, NULL keys included."""
    keys = parent.select(F.col(pk).alias("__parent_key"))
    return df.join(keys, df[fk] == keys["__parent_key"], "left_anti")


def resolve_polymorphic(
    df: DataFrame,
    type_col: str,
    id_col: str,
    targets: Mapping[str, tuple[DataFrame, str, str]],
    out: str,
) -> DataFrame:
    """Look up a value in the table that ``type_col`` names.

    ``targets`` maps a type value to (table, its id column, its value column).
    The targets are tagged and unioned, then joined once on (type, id); an
    unknown type or id gives NULL. Types compare exactly.
    """
    tagged = None
    for type_value, (table, key, value) in targets.items():
        part = table.select(
            F.lit(type_value).alias("__ref_type"), F.col(key).alias("__ref_id"), F.col(value).alias(out)
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    cond = (df[type_col] == tagged["__ref_type"]) & (df[id_col] == tagged["__ref_id"])
    return df.join(tagged, cond, "left").drop("__ref_type", "__ref_id")


def join_violations(df: DataFrame, other: DataFrame, on: Sequence[str] | str, predicate: Column) -> DataFrame:
    """Equi-join, then keep pairs breaking an inequality between the two sides."""
    return df.join(other, on, "inner").where(predicate)


def null_safe_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join a per-key lookup back on ``keys`` with NULL equal to NULL; lookup keys are dropped."""
    renamed = lookup
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__lk_{k}")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, how)
    return out.drop(*[f"__lk_{k}" for k in keys])


def repair_interval(df: DataFrame, start: str, end: str, flag: str) -> DataFrame:
    """NULL an interval end that precedes its start, and flag the row.

    The flag is computed from the original values and is NULL when either
    side is NULL; an end equal to the start is kept.
    """
    before = F.col(end) < F.col(start)
    return df.withColumns({flag: before, end: F.when(before, F.lit(None)).otherwise(F.col(end))})
