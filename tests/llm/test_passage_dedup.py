"""Relative parsing and the removal of repeated passages, against brute force."""

import random
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import passage_dedup
from forecourt.llm.passage_dedup import remove_repeated_passages
from forecourt.llm.relative_parsing import repeated_starts


@settings(max_examples=500, deadline=None)
@given(st.integers(1, 5).flatmap(lambda w: st.tuples(
    st.just(w), st.lists(st.lists(st.integers(0, 2), min_size=w, max_size=w + 7), min_size=1, max_size=9))))
def test_windows_in_earlier_pieces(case):
    window, pieces = case
    seen, wanted = set(), []
    for i, piece in enumerate(pieces):
        own = [tuple(piece[k:k + window]) for k in range(len(piece) - window + 1)]
        wanted += [(i, k) for k, w in enumerate(own) if w in seen]
        seen.update(own)
    found = repeated_starts(np.array(list(chain(*pieces)), np.uint64), np.array([len(p) for p in pieces]), window)
    assert list(zip(*(x.tolist() for x in found))) == wanted


def plain_removal(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            if window in seen:
                gone[k:k + length] = [True] * length
            seen.add(window)
        out[doc_id] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()
    return out


@pytest.mark.parametrize("block, gathered", [(60_000, 1_000_000), (1_500, 1_000_000), (1_500, 300), (1, 300)])
def test_removal_against_brute_force(spark, monkeypatch, block, gathered):
    monkeypatch.setattr(passage_dedup, "WORDS_PER_BLOCK", block)
    monkeypatch.setattr(passage_dedup, "WORDS_GATHERED", gathered)
    monkeypatch.setattr(passage_dedup, "WORDS_REMEMBERED", 7)
    rng = random.Random(5)
    words = ["the", "of", "größe", "été", "word", "a", "zebra", "it", "1984", "a b"]
    passages = [rng.choices(words, k=rng.choice([12, 25, 60])) for _ in range(8)]
    rows = []
    for i in range(200):
        parts = rng.choices(words, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            parts += rng.choice(passages)[rng.randint(0, 5):] + rng.choices(words, k=rng.randint(0, 9))
        rows.append((rng.randrange(10**12) * 200 + i, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(7 + i, rows[3][1]) for i in range(20)]
    rows += [(1, None), (2, ""), (3, "ab " * 900), (4, "x " * 20), (5, "x " * 19), (6, "a b c " * 50), (None, rows[0][1])]
    docs = spark.createDataFrame([(*r, 0, 1) for r in rows], "doc_id long, text string, runs int, kept int")
    out = remove_repeated_passages(docs.withColumnRenamed("runs", "meta.cut").repartition(5))
    assert out.columns == ["doc_id", "text", "meta.cut", "n_words", "n_removed", "kept"]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in out.collect()}
    whole = rows[0][1].encode().split()
    assert got.pop(None) == (len(whole), 0, b" ".join(whole).decode())
    assert got == plain_removal(rows, 20)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "every word here is another one")] * 2, "doc_id long, text string")
    assert remove_repeated_passages(docs.limit(0), 3).count() == 0
    assert [r["n_removed"] for r in remove_repeated_passages(docs, 3).collect()] == [0, 0]
