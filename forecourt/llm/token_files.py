"""Token ids in binary files from which single documents can be read.

A file holds one zstandard frame per document, in ascending order of document
id, and ends in a seek table. Each frame carries zstandard's own checksum of
its content, and the table one of the compressed frame, so damage is noticed
before and after decompression. The table and all fillers are skippable
frames: standard zstandard tools decompress a file to its ids.

    frame ... frame  filler            written for each batch of documents
    ...
    table header, columns, footer      document ids, token counts, frame
                                       offsets, frame sizes, crc32 of frames

Fillers, and the footer's mark, end in the line feed that Spark's text writer
puts after each row.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forecourt.llm.storage import in_small_batches
from forecourt.llm.tokens import slices, tokenizer_json, worker_encoder

SKIPPABLE = 0x184D2A5E
MARK = b"tokseek\n"
#: Per document: id (the smallest long for null), tokens, offset and size of its frame, crc32 of the frame.
ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u8"), ("offset", "<u8"), ("size", "<u8"), ("crc32", "<u4")])
NO_ID = np.iinfo(np.int64).min


def _skippable(content: bytes) -> bytes:
    """A frame that decompressors pass over, without its last byte, the line feed."""
    return struct.pack("<II", SKIPPABLE, len(content) + 1) + content


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode every whole text and write the ids, each document closed by ``end_id``.

    Documents are dealt by ranges of ``doc_id``: the files' names follow the
    ids, as do the documents within a file. A null text is empty. Rows without
    an id come first, rows that share an id follow each other by text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder, packer = worker_encoder(definition.value), zstandard.ZstdCompressor(level=1, write_checksum=True)
        entries, at = [], 0
        for batch in batches:
            for part in slices(batch):
                out = io.BytesIO()
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    frame = packer.compress(np.append(ids, np.uint32(end_id)).astype("<u4").tobytes())
                    entries.append((NO_ID if doc_id is None else doc_id, len(ids) + 1, at + out.tell(), len(frame),
                                    zlib.crc32(frame)))
                    out.write(frame)
                out.write(_skippable(b""))
                at += out.tell() + 1
                yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["value"])
        if entries:
            table = np.array(entries, ENTRY).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([_skippable(table + struct.pack("<Q", len(entries)) + MARK[:-1])], pa.binary())], ["value"])

    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(frames, "value binary").select(F.col("value").cast("string")).write.text(path)


def seek_table(file: BinaryIO) -> np.ndarray:
    """The documents of a file, read from its end."""
    tail = 8 + len(MARK)
    size = file.seek(0, io.SEEK_END)
    if size < tail:
        raise ValueError("not a token file")
    file.seek(size - tail)
    count, mark = struct.unpack(f"<Q{len(MARK)}s", file.read(tail))
    if mark != MARK:
        raise ValueError("not a token file")
    file.seek(size - tail - count * ENTRY.itemsize)
    return np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)


def read_frames(file: BinaryIO, table: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of the given rows of a file's seek table; only their frames are read and decompressed."""
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    for e in table:
        file.seek(int(e["offset"]))
        frame = file.read(int(e["size"]))
        if zlib.crc32(frame) != e["crc32"]:
            raise ValueError(f"damaged frame of document {e['doc_id']}")
        yield np.frombuffer(unpacker.decompress(frame), "<u4")


def read_documents(file: BinaryIO, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
    """The ids of single documents of one file."""
    table = seek_table(file)
    wanted = table[np.isin(table["doc_id"], np.fromiter(doc_ids, np.int64))]
    return dict(zip(wanted["doc_id"].tolist(), read_frames(file, wanted)))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: ``file``, ``doc_id``, ``start`` (ids before it in its file), ``n_tokens``, ``tokens``.

    ``tokens`` holds little-endian unsigned 32-bit ids.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                file = pa.BufferReader(content.as_buffer())
                table = seek_table(file)
                ends = np.cumsum(table["n_tokens"].astype(np.int64))
                for k in range(0, len(table), 1000):
                    part = table[k:k + 1000]
                    n = part["n_tokens"].astype(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name.as_py()] * len(part), pa.string()),
                        pa.array(part["doc_id"], pa.int64(), mask=part["doc_id"] == NO_ID),
                        pa.array(ends[k:k + 1000] - n, pa.int64()), pa.array(n, pa.int64()),
                        pa.array([ids.tobytes() for ids in read_frames(file, part)], pa.binary()),
                    ], ["file", "doc_id", "start", "n_tokens", "tokens"])

    return _files(spark, path).mapInArrow(
        documents, "file string, doc_id long, start long, n_tokens long, tokens binary")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def count_from_first_file(documents: DataFrame, path: str) -> DataFrame:
    """Let ``start`` count the ids of all documents before, not only of those in the same file.

    ``documents`` are rows of ``read_token_files``; drop ``tokens`` first if
    they aren't needed, as the rows may be shuffled. Only the files' seek
    tables are read for it.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(seek_table(pa.BufferReader(c.as_buffer()))["n_tokens"].sum()) for c in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.int64())], ["file", "total"])

    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = _files(documents.sparkSession, path).mapInArrow(totals, "file string, total long").select(
        "file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, "file").withColumn("start", F.col("start") + F.col("before")).drop("file", "before")
