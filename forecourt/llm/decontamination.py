"""Benchmark passages in a corpus, found with DataFrame operations alone.

A passage counts as an item of the benchmark when the word shingles of the two
are similar enough, repeats included. Three steps lead to it:

1. A text window can only be similar if it shares a shingle with the item, and
   moving a window on to its first shared shingle never makes it less similar.
   So the windows to look at start at shared shingles and have the item's size.
2. Every window and every item gets a SimHash. The fingerprints are cut into
   blocks. If two fingerprints differ in at most ``RADIUS`` bits, then some
   block of theirs differs in at most ``RADIUS // len(BLOCKS)`` bits. The items
   are indexed under all values so near to each of their blocks, and a window
   looks up its own blocks: no pair within the radius is missed.
3. The similarity of the pairs within the radius is computed exactly.

The benchmark is the stated query set; its index grows with the number of
items, not with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import columns_of, stored

#: Of two shingle sets with a similarity of 0.8, one pair in a thousand has fingerprints further apart.
RADIUS = 19
#: Sizes in bits of the blocks of a fingerprint, from its lowest bit.
BLOCKS = 13, 13, 13, 13, 12
#: Votes on three bits are counted in one long, in lanes of 22 bits whose 19th tells a majority.
LANES, LANE_BITS, MAJORITY_BIT = 1 | 1 << 22 | 1 << 44, 22, 18


def words(text: Column) -> Column:
    """The words of a text in lower case: runs of letters, digits and combining marks."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+"), lambda w: w != "")


def shingle_hashes(of: Column, size: int) -> Column:
    """The hashes of all runs of ``size`` words, in order; none for fewer words."""
    return F.when(F.size(of) >= size, F.transform(
        F.sequence(F.lit(0), F.size(of) - size),
        lambda i: F.xxhash64(*(F.get(of, i + k) for k in range(size))))).otherwise(F.array().cast("array<long>"))


def _with_hashes(texts: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by its shingle hashes; the words are a column of their own, so that they are split once."""
    return texts.withColumn("words", words(F.col("text"))).withColumn(
        "hashes", shingle_hashes(F.col("words"), size)).drop("text", "words")


def simhash(hashes: Column) -> Column:
    """The SimHash of an array of hashes: a bit is 1 if it is in more than half of them.

    Each sum holds the votes on three bits. What is added to it then carries a
    majority, and nothing less, into the majority bit. Arrays of up to half a
    million hashes are counted exactly.
    """
    def part(k: int) -> Column:
        votes = F.aggregate(hashes, F.lit(0).cast("long"),
                            lambda total, h: total + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(LANES)))
        carried = votes + (F.lit((1 << MAJORITY_BIT) - 1) - F.floor(F.size(hashes) / 2)) * F.lit(LANES)
        return F.shiftleft(F.shiftrightunsigned(carried, MAJORITY_BIT).bitwiseAND(F.lit(LANES)), k)

    bits = part(0)
    for k in range(1, LANE_BITS):
        bits = bits.bitwiseOR(part(k))
    return bits


def as_set(hashes: Column) -> Column:
    """The same hashes, repeats told apart by their number, so that set operations count repeats."""
    numbered = F.transform(hashes, lambda h, i: F.when(
        F.array_position(hashes, h) == i + 1, h).otherwise(
        F.xxhash64(h, F.size(F.filter(F.slice(hashes, F.lit(1), i), lambda other: other == h)))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), hashes).otherwise(numbered)


def similarity(a: Column, b: Column) -> Column:
    """Shared shingles as a part of all shingles of two bags, each made by ``as_set``."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(fingerprint: Column) -> list[Column]:
    start, out = 0, []
    for bits in BLOCKS:
        out.append(F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << bits) - 1)).cast("int"))
        start += bits
    return out


def _indexed(items: DataFrame) -> DataFrame:
    """Each item under every value that a block within the radius can have."""
    near = items.sparkSession.range(1 << max(BLOCKS)).select(F.col("id").cast("int").alias("flips")).where(
        F.bit_count("flips") <= RADIUS // len(BLOCKS))
    limited = [F.struct(block.alias("value"), F.lit(1 << bits).alias("limit"))
               for block, bits in zip(_blocks(F.col("item_print")), BLOCKS)]
    blocks = items.select("*", F.posexplode(F.array(*limited)).alias("block", "own"))
    return blocks.join(near, F.col("flips") < F.col("own.limit")).select(
        "item_id", "n_shingles", "item_print", "item_set", "block",
        F.col("own.value").bitwiseXOR(F.col("flips")).alias("value"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Returns one row per document and item with the most similar
    passage, the first of equals: ``doc_id``, ``item_id``, ``similarity``,
    ``first_word`` (from 0) and ``n_words``. Letter case, white space and
    punctuation don't count. Items of fewer than ``shingle`` words can't be told
    from chance and match nothing, like null and empty texts. Items with equal
    texts each match. Rows without an id are passed over.
    """
    items = stored(_with_hashes(benchmark.where("item_id is not null").select("item_id", "text"), shingle).select(
        "item_id", "hashes", F.size("hashes").alias("n_shingles")), "benchmark-shingles").where("n_shingles > 0")
    items = stored(items.withColumn("item_print", simhash(F.col("hashes"))).withColumn(
        "item_set", as_set(F.col("hashes"))), "benchmark-items")
    sizes = items.select(F.explode("hashes").alias("hash"), "n_shingles").groupBy("hash").agg(
        F.collect_set("n_shingles").alias("sizes"))

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    # The outer form keeps Spark from computing the hashes a second time, to filter out empty arrays.
    starts = (_with_hashes(texts, shingle).select("doc_id", F.posexplode_outer("hashes").alias("start", "hash"))
              .join(sizes, "hash").select("doc_id", F.struct("start", "sizes").alias("start")))
    # A document has no more starts than words.
    starts = starts.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    windows = (_with_hashes(texts.join(starts, "doc_id"), shingle)
               .select("doc_id", "hashes", F.explode_outer("starts").alias("at"))
               .select("doc_id", "hashes", F.col("at.start").alias("start"), F.explode_outer("at.sizes").alias("n_shingles"))
               .select("doc_id", "start", "n_shingles", F.slice("hashes", F.col("start") + 1, F.col("n_shingles")).alias("window")))
    windows = stored(stored(windows, "windows").withColumn("print", simhash(F.col("window"))), "window-prints")

    looked_up = windows.select("*", F.posexplode(F.array(*_blocks(F.col("print")))).alias("block", "value"))
    close = looked_up.join(_indexed(items), ["n_shingles", "block", "value"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    found = (close.withColumn("similarity", similarity(as_set(F.col("window")), F.col("item_set")))
             .where(F.col("similarity") >= threshold))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_shingles"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("first_word"),
        (F.col("best.n_shingles") + shingle - 1).alias("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all columns; rows without an id stay."""
    found = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*columns_of(docs))
