"""Removal of passages of words that occur earlier, by relative Lempel-Ziv parsing.

Every window of ``length`` words that also starts earlier in the corpus is
removed. Documents are parsed against reference blocks, each of which holds an
index of text. So that no document has to meet every block, equal windows are
sent to the same one:

1. Each window is filed under its anchor, the few words in it with the smallest
   hash; windows in a row with one anchor are a stretch. Stretches whose anchor
   occurs once are in no other document and need no parsing.
2. A stretch that a block holds as a whole is a single factor, copied from its
   earliest place. The index finds those by hash, within WORDS_GATHERED words
   before anything is shuffled, so that a text with very many copies costs little.
3. The other stretches are parsed against all that their block holds of earlier
   documents. Factors of ``length`` words and more are repeated, as are the
   windows across two factors that match.
4. An anchor with more text than a block holds has its windows dealt over all
   blocks, each as a stretch of its own, which is one factor or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.relative_parsing import repeated_starts
from forecourt.llm.storage import columns_of, in_small_batches, stored, unused_name
from forecourt.llm.stretches import STRETCH, Stretches, later_copies, reduced
from forecourt.llm.tokens import forget_encoders

#: Words of an anchor, at most; fewer for short windows.
ANCHOR = 6
#: Words that a reference block holds, on average, and the most that one anchor may add.
WORDS_PER_BLOCK = 60_000
#: Words of text whose copies are told before anything is shuffled.
WORDS_GATHERED = 1_000_000
#: Distinct words whose hashes a task remembers.
WORDS_REMEMBERED = 300_000


class WordHashes(dict):
    """The hashes of words, remembered for those seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, text: pa.Scalar) -> np.ndarray:
        """The hashes of a text's words, which ASCII white space separates; a null text has none."""
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _gathered(found: Iterator[tuple[np.ndarray, ...]], most: int) -> Iterator[pa.RecordBatch]:
    """Stretches, reduced among those of ``most`` windows at a time."""
    held, windows = [], 0
    for columns in found:
        held.append(columns)
        windows += int(columns[-1].sum())
        if windows >= most:
            yield from reduced(*map(np.concatenate, zip(*held)))
            held, windows = [], 0
    if held:
        yield from reduced(*map(np.concatenate, zip(*held)))


def _cut(length: int):
    """The stretches of whole texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        stretches, hashes = Stretches(length, ANCHOR), WordHashes()

        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    words = hashes.of(text)
                    if len(words) >= length:
                        anchor, content, start, windows = stretches.of(words)
                        yield anchor, content, np.full(len(start), doc_id), start, windows

        yield from _gathered(found(), WORDS_GATHERED)

    return cut


def _single_windows(length: int):
    """Each window of the stretches listed beside each text as a stretch of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, hashes = Stretches(length, ANCHOR), WordHashes()

        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                    words = hashes.of(text)
                    for w in wanted:
                        n, start = w["windows"], w["start"]
                        content = stretches.single(words[start:start + n + length - 1]).view(np.int64)
                        yield np.full(n, w["anchor"]), content, np.full(n, doc_id), np.arange(start, start + n), np.ones(n, np.int64)

        yield from _gathered(found(), WORDS_GATHERED // 4)

    return cut


def _pieces(length: int):
    """The hashed words of the stretches listed beside each text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = hashes.of(text)
                rows += [(doc_id, w["start"], w["windows"], w["anchor"],
                          words[w["start"]:w["start"] + w["windows"] + length - 1].tobytes()) for w in wanted]
            for k in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[k:k + 20_000]), (*[pa.int64()] * 4, pa.binary()))],
                    ["doc_id", "start", "windows", "anchor", "piece"])

    return extract


def _parsed(length: int):
    """Windows of a block's stretches that an earlier document holds, or the same one earlier, as runs."""
    def parse(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_id, start = block["doc_id"].to_numpy(), block["start"].to_numpy()
        # A repeated row brings its stretches again; they are no later copies.
        new = np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1]))
        block, doc_id, start = block.filter(pa.array(new)), doc_id[new], start[new]
        words = np.frombuffer(b"".join(block["piece"].to_pylist()), np.uint64)
        piece, offset = repeated_starts(words, block["windows"].to_numpy() + length - 1, length)
        run = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1))
        return pa.table({"doc_id": doc_id[piece[run]], "start": start[piece[run]] + offset[run],
                         "windows": np.diff(np.append(run, len(piece)))})

    return parse


def _without(length: int):
    """Take the words under the removed windows out of each text."""
    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, runs):
            words = (text or "").encode().split()
            kept, end = [], 0
            for start, windows in sorted((r["start"], r["windows"]) for r in (own if own is not None else ())):
                kept += words[end:start]
                end = max(end, start + windows + length - 1)
            kept += words[end:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return F.pandas_udf(remove, "n_words long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by a passage of ``length`` words that also starts earlier.

    Words are what ASCII white space separates, compared as they are. Adds to
    the columns of ``docs``: ``n_words``, ``n_removed`` and ``kept``, the
    remaining words of ``text`` joined by spaces; columns of these names are
    replaced. A null text has no words. Earlier means in a document with a
    smaller ``doc_id`` or further up in the same one. What repeats is judged on
    the input: passages may overlap each other and what is removed. Rows
    without an id are kept whole and repeat nothing. Rows that share an id must
    share the text; each is cut like one document.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    runs, cut = unused_name(docs, "runs"), unused_name(docs, "cut")
    found = docs.join(_repeated_runs(docs, length).withColumnRenamed("runs", runs), "doc_id", "left").withColumn(
        cut, _without(length)(F.col("text"), F.col(runs)))
    return found.select(*columns_of(docs), f"{cut}.*")


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """The windows to remove from each document, as runs of consecutive windows: ``doc_id``, ``runs``."""
    run = ["doc_id", "start", "windows"]
    with_id = in_small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    stretches = stored(with_id.mapInArrow(_cut(length), STRETCH), "stretches")
    fresh = stretches.where("anchor is not null")
    recurring = fresh.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1")
    indexed = stored(later_copies(fresh.join(recurring, "anchor")).where("removed or differ").select(
        *run, "anchor", "removed", (F.col("n") * 2 * length > WORDS_PER_BLOCK).alias("frequent")), "recurring-stretches")

    def texts_with(wanted: DataFrame) -> DataFrame:
        listed = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("wanted"))
        return with_id.join(listed, "doc_id").select("doc_id", "text", "wanted")

    rare = indexed.where("not removed and not frequent")
    n_blocks = 1 + (rare.agg(F.sum(F.col("windows") + length)).first()[0] or 0) // WORDS_PER_BLOCK
    parsed = texts_with(rare).mapInArrow(
        _pieces(length), "doc_id long, start long, windows long, anchor long, piece binary").groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(n_blocks))).applyInArrow(_parsed(length), "doc_id long, start long, windows long")
    removed = [stretches.where("anchor is null"), indexed.where("removed"), parsed]
    if not indexed.where("not removed and frequent").isEmpty():
        single = stored(texts_with(indexed.where("not removed and frequent")).mapInArrow(_single_windows(length), STRETCH), "windows")
        removed += [single.where("anchor is null"), later_copies(single.where("anchor is not null")).where("removed")]
    runs = removed[0].select(run)
    for more in removed[1:]:
        runs = runs.unionByName(more.select(run))
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
