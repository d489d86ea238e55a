"""Removal of repeated byte strings, by merged Burrows-Wheeler transforms.

Every window of ``length`` bytes that also starts earlier in the corpus is
removed. No suffix array of the whole corpus is built; the work is dealt out so
that equal windows always meet:

1. Each window is filed under its anchor, the run of ANCHOR bytes in it with the
   smallest hash. Consecutive windows mostly share an anchor; together they are
   a stretch. Equal windows have equal anchors, so a stretch whose anchor occurs
   once repeats nothing.
2. Of equal stretches all but the earliest are removed, within TEXT_GATHERED
   bytes of text before anything is shuffled and then over all tasks. So a text
   with very many copies costs a row per TEXT_GATHERED bytes.
3. Different stretches with one anchor can still share windows. Their anchors are
   dealt into cells; for each cell a task builds two transforms, merges them and
   reads the repeated windows off the intervals with a long enough common prefix.
4. An anchor with more text than a cell takes has its windows compared one by one,
   by hash, which deals them over all tasks. So the work grows with the text, not
   with the pairs of stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.bwt import repeated_windows
from forecourt.llm.storage import columns_of, in_small_batches, stored, unused_name
from forecourt.llm.stretches import STRETCH, Stretches, later_copies, reduced
from forecourt.llm.tokens import forget_encoders, slices

#: Bytes of an anchor, at most; shorter for short windows.
ANCHOR = 32
#: Bytes of stretches whose transforms are merged in one task, on average, and the most that one anchor may add.
BYTES_PER_CELL = 500_000
#: Bytes of text whose copies are told before anything is shuffled.
TEXT_GATHERED = 8_000_000


def _cut(length: int):
    """Stretches of whole texts, reduced among the texts gathered."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        stretches, found, gathered = Stretches(length, ANCHOR), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if text.is_valid and len(data := text.as_buffer().to_pybytes()) >= length:
                    anchor, content, start, windows = stretches.of(np.frombuffer(data, np.uint8))
                    found.append((anchor, content, np.full(len(start), doc_id), start, windows))
                    gathered += len(data)
                if gathered >= TEXT_GATHERED:
                    yield from reduced(*map(np.concatenate, zip(*found)))
                    found, gathered = [], 0
        if found:
            yield from reduced(*map(np.concatenate, zip(*found)))

    return cut


def _windows_of_stretches(length: int):
    """Each window of the stretches listed beside each text as a stretch of its own, reduced among those gathered."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, found, gathered = Stretches(length, ANCHOR), [], 0
        for batch in batches:
            for doc_id, text, wanted in zip(*(batch.column(i) for i in range(3))):
                data, doc_id = text.as_buffer().to_pybytes(), doc_id.as_py()
                for w in wanted.as_py():
                    n, start = w["windows"], w["start"]
                    piece = np.frombuffer(data, np.uint8, n + length - 1, start)
                    found.append((np.full(n, w["anchor"]), stretches.single(piece).view(np.int64),
                                  np.full(n, doc_id), np.arange(start, start + n), np.ones(n, np.int64)))
                    gathered += n
                    if gathered >= TEXT_GATHERED // 8:
                        yield from reduced(*map(np.concatenate, zip(*found)))
                        found, gathered = [], 0
        if found:
            yield from reduced(*map(np.concatenate, zip(*found)))

    return cut


def _texts_of_stretches(length: int):
    """The bytes of the stretches listed beside each text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text, wanted in zip(*(part.column(i) for i in range(3))):
                    data, doc_id = text.as_buffer().to_pybytes(), doc_id.as_py()
                    rows += [(doc_id, w["start"], w["windows"], w["anchor"],
                              data[w["start"]:w["start"] + w["windows"] + length - 1]) for w in wanted.as_py()]
                for k in range(0, len(rows), 20_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows[k:k + 20_000]), (*[pa.int64()] * 4, pa.binary()))],
                        ["doc_id", "start", "windows", "anchor", "piece"])

    return extract


def _merged(length: int):
    """Repeated windows among the stretches of a cell, as runs."""
    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_id, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        # A repeated row brings its stretches again; they are no later copies.
        new = np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1]))
        table, doc_id, start = table.filter(pa.array(new)), doc_id[new], start[new]
        piece, offset = repeated_windows(table["piece"].to_pylist(), table["windows"].to_numpy(), length)
        run = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1))
        return pa.table({"doc_id": doc_id[piece[run]], "start": start[piece[run]] + offset[run],
                         "windows": np.diff(np.append(run, len(piece)))})

    return find


def _without(length: int):
    """Take the bytes under the removed windows out of each text."""
    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, runs):
            data = (text or "").encode("utf-8", "replace")
            kept, end, n_spans = [], 0, 0
            for start, windows in sorted((r["start"], r["windows"]) for r in (own if own is not None else ())):
                if start > end or not n_spans:
                    kept.append(data[end:start])
                    n_spans += 1
                end = max(end, start + windows + length - 1)
            kept = b"".join([*kept, data[end:]])
            rows.append((len(data), len(data) - len(kept), n_spans, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return F.pandas_udf(remove, "n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Adds to the columns of ``docs``: ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes of ``text``;
    columns of these names are replaced. Texts are UTF-8 bytes, null is empty.
    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one. What repeats is judged on the input: strings may overlap each
    other and what is removed. Rows without an id are kept whole and repeat
    nothing. Rows that share an id must share the text; each is cut like one
    document.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    runs, cut = unused_name(docs, "runs"), unused_name(docs, "cut")
    found = docs.join(_repeated_runs(docs, length).withColumnRenamed("runs", runs), "doc_id", "left").withColumn(
        cut, _without(length)(F.col("text"), F.col(runs)))
    return found.select(*columns_of(docs), f"{cut}.*")


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """The windows to remove from each document, as runs of consecutive windows: ``doc_id``, ``runs``."""
    run = ["doc_id", "start", "windows"]
    with_id = in_small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    cut = stored(with_id.mapInArrow(_cut(length), STRETCH), "stretches")
    fresh = cut.where("anchor is not null")
    recurring = fresh.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1")
    compared = stored(later_copies(fresh.join(recurring, "anchor")).where("removed or differ").select(
        *run, "anchor", "removed", (F.col("n") * 2 * length > BYTES_PER_CELL).alias("frequent")), "recurring-stretches")

    def texts_with(stretches: DataFrame) -> DataFrame:
        wanted = stretches.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("wanted"))
        return with_id.join(wanted, "doc_id").select("doc_id", "text", "wanted")

    rare = compared.where("not removed and not frequent")
    n_cells = 1 + (rare.agg(F.sum(F.col("windows") + length)).first()[0] or 0) // BYTES_PER_CELL
    merged = texts_with(rare).mapInArrow(
        _texts_of_stretches(length), "doc_id long, start long, windows long, anchor long, piece binary").groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(n_cells))).applyInArrow(_merged(length), "doc_id long, start long, windows long")
    removed = [cut.where("anchor is null"), compared.where("removed"), merged]
    if not compared.where("not removed and frequent").isEmpty():
        single = stored(texts_with(compared.where("not removed and frequent")).mapInArrow(
            _windows_of_stretches(length), STRETCH), "windows")
        removed += [single.where("anchor is null"), later_copies(single.where("anchor is not null")).where("removed")]
    runs = removed[0].select(run)
    for more in removed[1:]:
        runs = runs.unionByName(more.select(run))
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
