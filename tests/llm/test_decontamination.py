"""Benchmark passages found with DataFrame operations, against brute force over all windows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from forecourt.llm.decontamination import as_set, find_benchmark_passages, simhash, without_benchmark


def plain_words(text):
    return [w for w in re.split(r"\W+", (text or "").lower()) if w]


def plain_similarity(a, b, k=5):
    a, b = (Counter(tuple(w[i:i + k]) for i in range(len(w) - k + 1)) for w in (a, b))
    return (a & b).total() / max((a | b).total(), 1)


def test_simhash_is_the_majority_of_each_bit(spark):
    rng = random.Random(2)
    rows = [[rng.getrandbits(64) - 2**63 for _ in range(n)] for n in (1, 2, 3, 16, 17, 700)]
    frame = spark.createDataFrame([(r,) for r in rows], "hashes array<long>")
    for r in frame.select("hashes", simhash(F.col("hashes")).alias("bits")).collect():
        wanted = sum((2 * sum(h >> b & 1 for h in r["hashes"]) > len(r["hashes"])) << b for b in range(64))
        assert r["bits"] % 2**64 == wanted


def test_repeats_are_told_apart(spark):
    frame = spark.createDataFrame([([1, 2, 1, 1, 2],), ([3, 1],)], "h array<long>")
    sets = [r[0] for r in frame.select(as_set(F.col("h"))).collect()]
    assert len(set(sets[0])) == 5 and sets[0][:2] == [1, 2] and sets[1] == [3, 1]


def test_passages_against_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([12, 30, 80])))) for i in range(12)]
    items += [(20, "too few words here"), (21, None), (22, "so " * 30), (23, items[0][1]), (None, items[1][1])]
    rows = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.choice([0, 5, 90]))
        if i % 2:
            passage = rng.choice(items[:12])[1].upper().split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.randrange(len(passage))] = "other"
            cut = rng.choice([0, 0, 1, 3])
            text[len(text) // 2:len(text) // 2] = passage[cut:]
        rows.append((i, " , ".join(text), 1))
    rows += [(900, None, 1), (901, "", 1), (902, "so " * 33, 1), (None, items[0][1], 1), (903, items[3][1] + " end " * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    wanted = {}
    for d, text, _ in rows:
        have = plain_words(text)
        for i, item in items:
            need = plain_words(item)
            if d is not None and i is not None and len(need) >= 5 and set(have) & set(need):
                best = max((plain_similarity(have[s:s + len(need)], need) for s in range(min(len(have), 400))), default=0)
                if best >= 0.8:
                    wanted[d, i] = round(best, 9)
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert len(wanted) > 40 and got == wanted
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in wanted}
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
