"""Merged transforms and the removal of repeated strings, against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import stretches, substring_dedup
from forecourt.llm.bwt import repeated_windows
from forecourt.llm.stretches import Stretches
from forecourt.llm.substring_dedup import remove_repeated_strings


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=14), max_size=7), st.integers(1, 8))
def test_repeated_windows(texts, length):
    pieces = [t.encode() for t in texts]
    windows = np.array([max(len(p) - length + 1, 0) for p in pieces], np.int64)
    seen, wanted = set(), []
    for i, p in enumerate(pieces):
        for k in range(windows[i]):
            if p[k:k + length] in seen:
                wanted.append((i, k))
            seen.add(p[k:k + length])
    assert list(zip(*(x.tolist() for x in repeated_windows(pieces, windows, length)))) == wanted


def test_stretches_cover_every_window_once(monkeypatch):
    monkeypatch.setattr(stretches, "_BLOCK", 1000)
    text = bytes(random.Random(3).choices(b"abc ", k=5000))
    _, _, start, windows = Stretches(100, 32).of(np.frombuffer(text, np.uint8))
    assert np.concatenate([np.arange(s, s + n) for s, n in zip(start, windows)]).tolist() == list(range(4901))


def plain_removal(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k:k + length] = [True] * length
            seen.add(data[k:k + length])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[doc_id] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("cell, gathered", [(500_000, 8_000_000), (3_000, 8_000_000), (3_000, 2_000), (0, 2_000)])
def test_removal_against_brute_force(spark, monkeypatch, cell, gathered):
    monkeypatch.setattr(substring_dedup, "BYTES_PER_CELL", max(cell, 1))
    monkeypatch.setattr(substring_dedup, "TEXT_GATHERED", gathered)
    rng = random.Random(5)
    words = ["the", "of", "größe", "été", "word", "a", "zebra", "it", "1984", "über"]
    passages = [" ".join(rng.choices(words, k=rng.choice([15, 30, 60]))) for _ in range(8)]
    rows = []
    for i in range(160):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            parts += [p[rng.randint(0, 5):], " ".join(rng.choices(words, k=rng.randint(0, 9)))]
        rows.append((rng.randrange(10**12) * 200 + i, rng.choice(["", " "]).join(parts)))
    rows += [(7 + i, rows[3][1]) for i in range(20)]
    rows += [(1, None), (2, ""), (3, "ab" * 900), (4, "x" * 100), (5, "x" * 99), (6, "y" * 300), (None, rows[0][1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in remove_repeated_strings(docs).collect()}
    whole = rows[0][1].encode()
    assert got.pop(None) == (len(whole), 0, 0, whole)
    assert got == plain_removal(rows, 100)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "z" * 50 + "word " * 9)] * 2, "doc_id long, text string")
    assert remove_repeated_strings(docs.limit(0)).count() == 0
    assert [r["n_removed"] for r in remove_repeated_strings(docs).collect()] == [0, 0]


def test_copies_and_runs_of_one_character_cost_few_rows():
    texts = pa.record_batch([pa.array(range(300)), pa.array(["-" * 5000, "one short text, said again " * 5, "=" * 900] * 100)],
                            ["doc_id", "text"])
    rows = pa.Table.from_batches(substring_dedup._cut(100)(iter([texts])))
    assert rows.num_rows < 400


def test_a_frequent_phrase_is_not_compared_pair_by_pair(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(substring_dedup, "BYTES_PER_CELL", 20_000)

    def counted(length, merged=substring_dedup._merged):
        def find(table):
            with open(tmp_path / f"{os.getpid()}", "a") as sizes:
                sizes.write(f"{table.num_rows}\n")
            return merged(length)(table)
        return find

    monkeypatch.setattr(substring_dedup, "_merged", counted)
    rng = random.Random(2)
    phrase = "a phrase of some eighty bytes that very many documents hold, each in its own place"
    rows = [(i, f"{rng.getrandbits(400):x} {phrase} {rng.getrandbits(400):x}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_strings(docs).collect()}
    assert got == {i: kept for i, (_, _, _, kept) in plain_removal(rows, 100).items()}
    assert sum(int(n) for f in tmp_path.iterdir() for n in f.read_text().split()) < 2 * len(rows)


def test_repeated_rows_keep_what_occurs_once(spark):
    rng = random.Random(4)
    shared = "a phrase that both documents hold, shorter than a window but longer than an anchor"
    rows = [(i, f"{rng.getrandbits(900):x} {shared} {rng.getrandbits(900):x}") for i in (1, 2)]
    docs = spark.createDataFrame([*rows, *rows, rows[0]], "doc_id long, text string")
    assert [r["n_removed"] for r in remove_repeated_strings(docs).collect()] == [0] * 5
