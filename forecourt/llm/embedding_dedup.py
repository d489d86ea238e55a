"""Near-duplicate embeddings: an exact range join around pivots.

Vectors are points on the unit sphere, and the angle between them is a metric.
Every vector belongs to the cell of its nearest pivot. By the triangle
inequality a vector within the radius of a member of a cell is at most two
radii further from that cell's pivot than from its own, so it is sent to the
cells for which this holds and to no others. Each cell then joins by itself.

Equal vectors are one entry with a count. A cell of any size is cut into
blocks that are compared pair by pair, so no task holds a whole cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.linking import Forest
from forecourt.llm.storage import stored
from forecourt.operators.graph import link_components

#: Distinct vectors for each pivot, and the most pivots there are; the pivots reach every task.
VECTORS_PER_PIVOT, MOST_PIVOTS = 20_000, 256
#: Vectors of a cell in one block.
BLOCK = 4000
#: Added to the radius of replication, far above rounding errors of angles; the comparison itself is exact.
SLACK = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """The rows of a column of lists that all have ``dim`` entries, scaled to avoid overflow and at unit length."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    return _unit(x / np.abs(x).max(axis=1, keepdims=True))


def _placed(pivots: dict[int, np.ndarray], radius: float):
    """Send each vector to its own cell and to those it may have links in."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                for rows in np.array_split(np.flatnonzero(dims == dim), 1 + len(dims) // 4096):
                    if not len(rows):
                        continue
                    part = batch.take(pa.array(rows))
                    angles = np.arccos(np.clip(_matrix(part.column("embedding"), dim) @ pivots[dim].T, -1, 1))
                    own = np.argmin(angles, axis=1)
                    at, cell = np.nonzero(angles <= angles.min(axis=1, keepdims=True) + 2 * radius + SLACK)
                    sent = part.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [*sent.columns, pa.array(cell.astype(np.int32)), pa.array(own[at] == cell)],
                        [*part.schema.names, "cell", "own"])

    return place


def _joined(threshold: float):
    """Links of the members in one block of a cell with all vectors in another block."""
    def join(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("first")
        first, copies = block["first"].to_numpy(), block["copies"].to_numpy()
        side, own = block["side"].to_numpy(), block["own"].to_numpy()
        x = _matrix(block["embedding"].combine_chunks(), block["dim"][0].as_py())
        row, column = block["row"][0].as_py(), block["column"][0].as_py()
        a, b = np.flatnonzero(own & (side == row)), np.flatnonzero(side == column)
        links, forest = np.zeros(len(first), np.int64), Forest(len(first))
        for k in range(0, len(a), 512):
            hit_a, hit_b = np.nonzero(x[a[k:k + 512]] @ x[b].T >= threshold)
            hit_a, hit_b = a[k:k + 512][hit_a], b[hit_b]
            apart = hit_a != hit_b
            hit_a, hit_b = hit_a[apart], hit_b[apart]
            np.add.at(links, hit_a, copies[hit_b])
            forest.link(hit_a, hit_b)
        root = forest.roots(np.arange(len(first)))
        keep = (links > 0) | (root != np.arange(len(first)))
        return pa.table({"first": first[keep], "root": first[root[keep]], "links": links[keep]})

    return join


def embedding_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns one row per row of
    ``vectors``: ``vec_id``, ``n_links`` (other vectors it is linked with) and
    ``component_id`` (the smallest ``vec_id`` it reaches). Cosines are taken in
    double precision. A vector links with nothing if it or its label is null,
    if it is all zero or holds a null or non-finite component; vectors of
    different lengths don't link. Repeated rows are separate vectors.
    """
    spark = vectors.sparkSession
    values = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull()
              & F.forall(values, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
              & F.exists(values, lambda v: v != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    key = [F.when(F.col("usable"), F.xxhash64("label", v)).alias(k)
           for k, v in (("key", values), ("key2", F.reverse(values)))]
    keyed = rows.select("vec_id", "label", "embedding", "usable", *key)
    distinct = stored(
        keyed.where("usable").groupBy("key", "key2").agg(
            F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
            F.first("embedding").alias("embedding")).withColumn("dim", F.size("embedding")), "distinct-vectors")

    n_pivots = min(MOST_PIVOTS, 1 + distinct.count() // VECTORS_PER_PIVOT)
    pivots = {}
    for (dim,) in distinct.select("dim").distinct().collect():
        chosen = distinct.where(F.col("dim") == dim).orderBy(F.xxhash64("first")).limit(n_pivots).select("embedding")
        pivots[dim] = _matrix(pa.array([r[0] for r in chosen.collect()]), dim)
    schema = distinct.select("first", "copies", "label", "embedding", "dim").schema
    placed = stored(distinct.select(schema.names).mapInArrow(
        _placed(pivots, math.acos(threshold)), schema.add("cell", "integer").add("own", "boolean")), "placed-vectors")

    cell = ["label", "dim", "cell"]
    blocks = placed.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    sided = placed.join(blocks, cell).withColumn("side", side)
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    as_member = sided.where("own").withColumn("column", others).withColumn("row", F.col("side"))
    as_partner = sided.withColumn("row", others).withColumn("column", F.col("side")).where("not own or row <> column")
    found = stored(as_member.unionByName(as_partner).groupBy(*cell, "row", "column").applyInArrow(
        _joined(threshold), "first long, root long, links long"), "vector-links")

    components = link_components(found, "first", "root")
    counted = found.groupBy("first").agg(F.sum("links").alias("links"))
    by_vector = distinct.select("key", "key2", "first", "copies").join(counted, "first", "left").join(
        components, F.col("first") == F.col("node"), "left").select(
        "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first").alias("component"))
    return keyed.drop("label", "embedding").join(stored(by_vector, "vector-components"), ["key", "key2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
