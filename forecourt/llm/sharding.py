"""Shards of nearly equal size, by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays in one shard. Groups large
enough to matter are packed one by one; the many small ones are first dealt
into a fixed number of bundles by the hash of their text. So the number of
items to pack has a fixed bound, whatever the size of the corpus, and only
their sizes reach the driver.

Packing sorts the items by size and puts each into the shard with the least
remaining capacity that still holds it. The capacity is the smallest one found
with which the items need no more shards than asked for.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forecourt.llm.storage import unused_name

#: Bundles of small groups for each shard. More bundles make sizes more equal.
BUNDLES_PER_SHARD = 256
#: Rows of a shard are numbered in cells of about this many rows.
ROWS_PER_CELL = 200_000


class CapacityTree:
    """A multiset of integers below ``limit`` as a complete binary tree of counts."""

    def __init__(self, limit: int):
        self.leaves = 1 << max(1, limit.bit_length())
        self.count: dict[int, int] = defaultdict(int)

    def add(self, value: int, times: int = 1) -> None:
        node = self.leaves + value
        while node:
            self.count[node] += times
            node >>= 1

    def ceiling(self, value: int) -> int | None:
        """The smallest member that is at least ``value``."""
        node = self.leaves + value
        while node > 1 and not self.count.get(node):
            while node & 1 and node > 1:
                node >>= 1
            node += node > 1
        if node <= 1:
            return None
        while node < self.leaves:
            node = 2 * node if self.count.get(2 * node) else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(sizes: dict, capacity: int) -> list[list]:
    """Pack items into bins of a fixed capacity; returns each bin's items.

    An item larger than the capacity gets a bin of its own.
    """
    bins: list[list] = []
    tree, at = CapacityTree(capacity), defaultdict(list)
    for item in sorted(sizes, key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        room = tree.ceiling(size) if size <= capacity else None
        if room is None:
            bins.append([])
            number, room = len(bins) - 1, max(capacity, size)
        else:
            number = at[room].pop()
            tree.add(room, -1)
        bins[number].append(item)
        if room - size <= capacity:
            at[room - size].append(number)
            tree.add(room - size)
    return bins


def pack_into(sizes: dict, n_bins: int) -> list[list]:
    """Best-fit-decreasing with the smallest capacity found that needs at most ``n_bins`` bins."""
    low = max(-(-sum(sizes.values()) // n_bins), 1)
    high = low + max(sizes.values(), default=0)
    found = best_fit_decreasing(sizes, high)
    while low < high:
        capacity = (low + high) // 2
        tried = best_fit_decreasing(sizes, capacity)
        if len(tried) <= n_bins:
            found, high = tried, capacity
        else:
            low = capacity + 1
    return found + [[] for _ in range(n_bins - len(found))]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and one for the record itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of nearly equal bytes.

    Adds ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the
    shard) to the columns of ``docs``; columns of these names are replaced.
    Equal texts share a shard, null texts too. A group larger than an equal
    share stays whole: its shard exceeds the share, the others stay equal.
    Repeated rows are separate documents. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    n_bundles = BUNDLES_PER_SHARD * n_shards
    docs = docs.drop("shard", "slot").withColumn("size", text_size(F.col("text")))
    group = F.xxhash64("text")
    groups = docs.groupBy(group.alias("group")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    total = docs.agg(F.sum("size")).first()[0] or 0
    # At most n_bundles groups can be larger than this.
    large = F.col("size") > total // n_bundles
    bundle = F.pmod("group", F.lit(n_bundles))
    items = groups.groupBy(F.when(large, F.col("group")).alias("group"), bundle.alias("bundle")).agg(
        F.sum("size").alias("size"), F.sum("n").alias("n")).collect()
    packed = pack_into({(r["group"] is None, r["bundle"] if r["group"] is None else r["group"]): r["size"]
                        for r in items}, n_shards)
    shard_of = [(small, key, shard) for shard, content in enumerate(packed) for small, key in content]
    placed = spark.createDataFrame(shard_of, "small boolean, key long, shard int")
    own_key, own, shared_key, shared = (unused_name(docs, n) for n in ("group", "own_shard", "bundle", "shared_shard"))
    large_groups, bundles = (F.broadcast(placed.where(F.col("small") == small).select(
        F.col("key").alias(key), F.col("shard").alias(shard)))
        for small, key, shard in ((False, own_key, own), (True, shared_key, shared)))
    dealt = (docs.withColumn(own_key, group).join(large_groups, own_key, "left")
             .withColumn(shared_key, F.pmod(own_key, F.lit(n_bundles))).join(bundles, shared_key, "left")
             .withColumn("shard", F.coalesce(own, shared)).drop(own_key, shared_key, own, shared))
    return _numbered(dealt, sum(r["n"] for r in items))


def _numbered(dealt: DataFrame, n_rows: int) -> DataFrame:
    """Number the rows of each shard: within cells of bounded size, plus the rows of the cells before."""
    cell, n, before, row = (unused_name(dealt, name) for name in ("cell", "n", "before", "row"))
    dealt = dealt.withColumn(cell, F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 + n_rows // ROWS_PER_CELL)))
    earlier = Window.partitionBy("shard").orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = dealt.groupBy("shard", cell).agg(F.count(F.lit(1)).alias(n)).select(
        "shard", cell, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy("shard", cell).orderBy("doc_id", "size")
    return (dealt.withColumn(row, F.row_number().over(within)).join(cells, ["shard", cell])
            .withColumn("slot", F.col(before) + F.col(row) - 1).drop(cell, row, before))
