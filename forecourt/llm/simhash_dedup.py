"""Near duplicates by SimHash: exact comparison of all fingerprints, in tiles.

Documents with the same fingerprint are one entry. The distinct fingerprints
are dealt into slices by hash, and each pair of slices is compared in a task of
its own, so no task depends on how many documents are alike. Within a task the
fingerprints are sorted by the bit counts of their two halves. Those counts
differ by no more than the fingerprints themselves: tiles whose counts are
further apart than the radius are skipped, the others are compared by
exclusive or.

A task returns the links it finds as a forest, at most one link per
fingerprint, and the links of all tasks are joined to components.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.linking import Forest
from forecourt.llm.storage import columns_of, in_small_batches, stored
from forecourt.operators.graph import link_components

#: Hash seed of shingles.
SEED = 42
#: The fewer fingerprints a slice has, the more often each is sent: n fingerprints go to sqrt(n / this) tasks each.
SLICE_FACTOR = 4000
#: Fingerprints on the two sides of a tile.
TILE = 128, 4096

#: The bits of each byte, lowest first, and the place of each byte of a 64-bit number in its table of counts.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words end at ASCII white space and A-Z count as a-z. Repeated shingles
    count each time. A text with fewer words is one shingle, without any 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(p), SEED) for p in parts], np.uint64)
    counts = np.zeros(2048, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.bincount((part + _BYTE).ravel(), minlength=2048)
    ones = np.einsum("bv,vk->bk", counts.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def close_pairs(a: np.ndarray, b: np.ndarray, distance: int):
    """Yield arrays of positions in ``a`` and ``b`` whose fingerprints differ in at most ``distance`` bits."""
    def halves(x):
        low, high = np.bitwise_count(x & np.uint64(0xFFFFFFFF)), np.bitwise_count(x >> np.uint64(32))
        return low.astype(np.int64) << 8 | high

    keys_a, keys_b = halves(a), halves(b)
    order_a, order_b = np.argsort(keys_a, kind="stable"), np.argsort(keys_b, kind="stable")
    keys_b = keys_b[order_b]
    b = b[order_b]
    tiles, starts = np.unique(keys_a[order_a], return_index=True)
    for key, rows in zip(tiles, np.split(order_a, starts[1:])):
        low, high = key >> 8, key & 255
        near = []
        for d in range(-distance, distance + 1):
            if low + d >= 0:
                rest, base = distance - abs(d), (low + d) << 8
                near.append(np.arange(*np.searchsorted(keys_b, [base + max(high - rest, 0), base + high + rest + 1])))
        near = np.concatenate(near)
        for i in range(0, len(rows), TILE[0]):
            own = rows[i:i + TILE[0]]
            for j in range(0, len(near), TILE[1]):
                other = near[j:j + TILE[1]]
                hit_a, hit_b = np.nonzero(np.bitwise_count(a[own][:, None] ^ b[other]) <= distance)
                if len(hit_a):
                    yield own[hit_a], order_b[other[hit_b]]


def _linked_in_task(distance: int):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("first", ignore_index=True)
        bits, home = cell["fingerprint"].to_numpy().view(np.uint64), cell["slice"].to_numpy()
        i, j = cell["i"].iat[0], cell["j"].iat[0]
        a, b = np.flatnonzero(home == i), np.flatnonzero(home == j)
        forest = Forest(len(cell))
        for x, y in close_pairs(bits[a], bits[b], distance):
            forest.link(a[x], b[y])
        at, root = forest.links()
        first = cell["first"].to_numpy()
        return pd.DataFrame({"a": first[at], "b": first[root]})

    return compare


def simhash_groups(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text`` of ``docs``. Returns one row per row of
    ``docs``: ``doc_id``, ``fingerprint`` (64 bits as a long) and
    ``component_id``, the smallest ``doc_id`` of the group. Fingerprints are
    linked when they differ in at most ``distance`` bits. Null texts and texts
    without words have the fingerprint 0 and are linked like any other. A row
    without ``doc_id`` has no component and links nothing; rows that repeat a
    ``doc_id`` link like other rows.
    """
    simhash = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    prints = stored(in_small_batches(docs).select("doc_id", simhash("text").alias("fingerprint")), "fingerprints")
    groups = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                    "fingerprint-groups")
    slices = max(2, math.ceil(math.sqrt(groups.count() / SLICE_FACTOR)))
    home = F.pmod(F.xxhash64("fingerprint"), F.lit(slices)).cast("int")
    cells = (groups.withColumn("slice", home)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
             .withColumns({"i": F.least("slice", "other"), "j": F.greatest("slice", "other")}).drop("other"))
    links = cells.groupBy("i", "j").applyInPandas(_linked_in_task(distance), "a long, b long")
    components = link_components(links, "a", "b")
    by_print = groups.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(stored(by_print, "fingerprint-components"), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The documents that have the smallest id of their group, with all columns; rows without an id stay."""
    groups = simhash_groups(docs, shingle, distance)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*columns_of(docs))
