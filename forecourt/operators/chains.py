"""Following rows that point at a next row, through chains of any length, by pointer doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import reliable_checkpoint


def follow_chains(rows: DataFrame, node: str, following: str, sums: Sequence[str]) -> DataFrame:
    """For each row, the end of the chain that starts at it, the chain's length and its sums.

    ``following`` names the ``node`` that comes after a row, or is NULL at a
    chain's end, as is a node that no row has. Chains may merge. Returns
    ``node``, ``last`` (the last node), ``steps`` (rows in the chain, the first
    included) and the total of each ``sums`` column, which must not be NULL.

    Each round joins every unfinished stretch of a chain with the stretch that
    starts where it ends, so the rounds grow with the logarithm of the longest
    chain. Each round's rows are checkpointed. Rows that lead back to
    themselves raise a ValueError.
    """
    carried = ["steps", *sums]
    state = reliable_checkpoint(rows.select(
        F.col(node).alias("node"), F.col(following).alias("following"), F.col(node).alias("last"),
        F.lit(1).cast("long").alias("steps"), *sums))
    total = None
    while not (unfinished := state.where("following is not null")).isEmpty():
        total = state.count() if total is None else total
        if unfinished.agg(F.max("steps")).first()[0] > total:
            raise ValueError(f"{following} leads from a {node} back to itself")
        ahead = state.select(F.col("node").alias("start"), F.col("following").alias("beyond"), F.col("last").alias("end"),
                             *(F.col(c).alias(f"more_{c}") for c in carried))
        joined = unfinished.join(ahead, F.col("following") == F.col("start"), "left").select(
            "node", F.col("beyond").alias("following"), F.coalesce("end", "last").alias("last"),
            *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in carried))
        state = reliable_checkpoint(joined.unionByName(state.where("following is null")))
    return state.select(F.col("node").alias(node), "last", *carried)
