"""Near duplicates of texts and embeddings against brute force over all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import embedding_dedup
from forecourt.llm.embedding_dedup import embedding_groups
from forecourt.llm.linking import Forest
from forecourt.llm.simhash_dedup import close_pairs, fingerprint, one_of_each_group, simhash_groups


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_components(ids, linked):
    """The smallest id reachable from each position."""
    best = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(best[i], best[j])
            changed |= best[i] != low or best[j] != low
            best[i] = best[j] = low
    return best


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="aBÀ \n\x0b\x1f 1", max_size=60))
def test_fingerprint_of_any_text(text):
    assert fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_close_pairs_finds_every_pair():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 300, np.uint64)
    b = np.concatenate([a ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) ^ np.uint64(6), a[:50], ~a[:9]])
    found = {(int(x), int(y)) for xs, ys in close_pairs(a, b, 3) for x, y in zip(xs, ys)}
    assert found == {(i, j) for i in range(len(a)) for j in range(len(b)) if (int(a[i]) ^ int(b[j])).bit_count() <= 3}


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_forest(links):
    forest = Forest(20)
    for k in range(0, len(links), 4):
        part = np.array(links[k:k + 4]).reshape(-1, 2)
        forest.link(part[:, 0], part[:, 1])
    assert forest.roots(np.arange(20)).tolist() == plain_components(range(20), links)


def test_groups_of_texts(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 60, 300]))
        for _ in range(rng.choice([1, 3, 8])):
            base = [w if rng.random() > 0.01 else rng.choice(words) for w in base]
            texts.append(" ".join(base))
    texts += [None, "", " \n", *texts[:5]]
    rng.shuffle(texts)
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[0], "x")], "doc_id long, text string, fingerprint string")
    out = simhash_groups(docs, 4, 4).collect()
    assert [r["component_id"] for r in out if r["doc_id"] is None] == [None]
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in out if r["doc_id"] is not None}
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    wanted = plain_components([r[0] for r in rows], linked)
    assert got == {r[0]: (p, c) for r, p, c in zip(rows, prints, wanted)}
    kept = one_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*wanted, None}
    assert simhash_groups(docs.limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("per_pivot", [20_000, 40])
def test_groups_of_embeddings(spark, monkeypatch, per_pivot):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_PIVOT", per_pivot)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 16)) * 0.25).astype(np.float32)
    rows = [(i, x[i].tolist(), int(i % 2)) for i in range(400)]
    rows += [(400 + i, x[i].tolist(), int(i % 2)) for i in range(30)] + [(500 + i, x[0].tolist(), 0) for i in range(20)]
    rows += [(600, (2 * x[2]).tolist(), 0), (601, x[1].tolist(), None), (602, None, 1), (603, [0.0] * 16, 1),
             (604, [*x[1].tolist()[:-1], None], 1), (605, [float("nan"), *x[1].tolist()[1:]], 1), (606, [], 1),
             (607, [float("inf"), *x[1].tolist()[1:]], 1), (608, [1.0, 2.0], 1), (609, [2.0, 4.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_groups(vectors, 0.93).collect()}

    def usable(v):
        return v is not None and None not in v and np.isfinite(v).all() and np.any(v)

    linked, n = [], [0] * len(rows)
    for i, (_, v, label) in enumerate(rows):
        for j in range(i):
            w = rows[j][1]
            if label is not None and label == rows[j][2] and usable(v) and usable(w) and len(v) == len(w):
                v64, w64 = np.array(v, float), np.array(w, float)
                if v64 @ w64 / np.sqrt((v64 @ v64) * (w64 @ w64)) >= 0.93:
                    linked.append((i, j))
                    n[i] += 1
                    n[j] += 1
    wanted = plain_components([r[0] for r in rows], linked)
    assert len(linked) > 1000
    assert got == {r[0]: (k, c) for r, k, c in zip(rows, n, wanted)}
    assert embedding_groups(vectors.limit(0), 0.93).count() == 0
