"""Training sequences without padding: documents cut into power-of-two pieces.

A document of n tokens is cut into pieces of the maximal length and then, for
the rest, into one piece per bit set in its length, longest first. Every piece
is a sequence of its own, so no sequence crosses documents and none needs
padding. Batches are made from sequences of equal length: ``write_buckets``
stores each length in its own folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import in_small_batches
from forecourt.llm.tokens import slices, tokenizer_json, worker_encoder

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Piece lengths of n tokens: ``longest`` as often as it fits, then the powers of two of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, end_id: int, longest: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Cut every document into power-of-two sequences of at most ``longest`` tokens.

    Reads ``doc_id`` and ``text`` of ``docs`` and ignores other columns. Returns
    one row per piece: ``start`` (tokens of the document before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``
    (with the end id), ``sequence_id`` (unique) and ``offset`` (0: a piece
    fills its sequence). A null or empty text is the end id alone. Rows with a
    null or repeated ``doc_id`` are packed each by itself. ``longest`` must be
    a power of two; ``tokenizer`` is the path of a tokenizer's JSON file.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("longest must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    data, at = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes(), 0
                    for n in binary_lengths(len(data) // 4, longest):
                        rows.append((doc_id, at, n, data[4 * at:4 * (at + n)], len(data) // 4))
                        at += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA)

    pieces = in_small_batches(docs).select("doc_id", "text").mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                    ("doc_tokens", pa.int64())])


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences by length, one folder for each, ready to be batched."""
    pieces.write.partitionBy("length").parquet(path)
