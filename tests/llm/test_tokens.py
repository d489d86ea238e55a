"""Cached encoding equals encoding whole texts; packed pieces and token files give the ids back."""

import glob
import io
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.packing import binary_lengths, pack_documents, write_buckets
from forecourt.llm.token_files import (
    count_from_first_file, read_documents, read_frames, read_token_files, seek_table, write_token_files)
from forecourt.llm.tokens import Encoder, tokenizer_json

DEFINITION = tokenizer_json()
ENCODER = Encoder(DEFINITION, max_chars=50)
PLAIN = Tokenizer.from_str(DEFINITION)
PLAIN.encode_special_tokens = True
# Made up for the tests.
ODD_TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\n b", "a\n  b\t c", "it's 'tis '", "é ß 你好 🙂",
             " a  b", "x<|endoftext|> y", "word " * 3000, "z" * 20000, "12 345 6,7 -- ..\n.\r\n"]


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def test_cached_encoding_of_odd_texts():
    assert [a.tolist() for a in ENCODER.encode(ODD_TEXTS)] == [plain_ids(t) for t in ODD_TEXTS]
    assert ENCODER.encode([]) == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'sab1.é  ", max_size=12), max_size=4))
def test_cached_encoding_of_any_text(texts):
    assert [a.tolist() for a in ENCODER.encode(texts)] == [plain_ids(t) for t in texts]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, i % 3) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 1), (3, "a", 1), (3, "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)


def test_binary_lengths():
    assert binary_lengths(2048 + 7, 1024) == [1024, 1024, 4, 2, 1]
    assert binary_lengths(1, 1024) == [1] and binary_lengths(0, 8) == []


def test_pieces_put_documents_together(odd_docs, scratch_dir):
    rows = pack_documents(odd_docs, end_id=0, longest=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(r["length"] in {1 << k for k in range(7)} and r["offset"] == 0 for r in rows)
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["start"]))
    single = [r for r in rows if r["doc_id"] not in (3, None)]
    for i in {r["doc_id"] for r in single}:
        pieces = [r for r in single if r["doc_id"] == i]
        ids = plain_ids(ODD_TEXTS[i]) + [0]
        assert np.frombuffer(b"".join(r["tokens"] for r in pieces), "<u4").tolist() == ids
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    assert sum(r["length"] for r in rows if r["doc_id"] == 3) == 3 * 2
    write_buckets(pack_documents(odd_docs, end_id=0, longest=64), f"{scratch_dir}/buckets")


def test_pack_rejects_other_lengths_and_takes_empty_tables(odd_docs):
    with pytest.raises(ValueError):
        pack_documents(odd_docs, 0, longest=100)
    assert pack_documents(odd_docs.limit(0), 0).count() == 0


def test_token_files_round_trip(spark, odd_docs, scratch_dir):
    path = f"{scratch_dir}/files"
    write_token_files(odd_docs, path, end_id=2)
    rows = count_from_first_file(read_token_files(spark, path), path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, 3, 3, *range(4, len(ODD_TEXTS))]
    at = 0
    for r in rows:
        text = "no id" if r["doc_id"] is None else ODD_TEXTS[r["doc_id"]]
        assert np.frombuffer(r["tokens"], "<u4").tolist() == plain_ids(text) + [2]
        assert (r["start"], r["n_tokens"]) == (at, len(r["tokens"]) // 4)
        at += r["n_tokens"]


def test_single_documents_and_damage(spark, odd_docs, scratch_dir):
    path = f"{scratch_dir}/files"
    write_token_files(odd_docs, path, end_id=2)
    found = {}
    for name in glob.glob(f"{path}/part-*"):
        with open(name, "rb") as f:
            found |= {k: v.tolist() for k, v in read_documents(f, [5, 12, 999]).items()}
    assert found == {i: plain_ids(ODD_TEXTS[i]) + [2] for i in (5, 12)}
    name = max(glob.glob(f"{path}/part-*"), key=lambda p: len(open(p, "rb").read()))
    data = bytearray(open(name, "rb").read())
    data[8] ^= 1
    damaged = io.BytesIO(data)
    with pytest.raises(ValueError):
        list(read_frames(damaged, seek_table(damaged)))
    with pytest.raises(ValueError):
        read_documents(io.BytesIO(b"something else, not such a file"), [1])


def test_empty_table_gives_empty_files(spark, odd_docs, scratch_dir):
    write_token_files(odd_docs.limit(0), f"{scratch_dir}/none", end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_digest_matches_crc32(spark, odd_docs):
    r = pack_documents(odd_docs.where("doc_id = 3"), 0).select("tokens", F.crc32("tokens").alias("c")).first()
    assert r["c"] == zlib.crc32(r["tokens"])
