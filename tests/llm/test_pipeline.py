"""The whole corpus pipeline: every stage takes effect and keeps clean documents."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, scratch_dir):
    rng = random.Random(11)
    # Made-up words and documents.
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n - 1)) + " \x01b\ufffd"

    item, passage = text(30), text(40)
    clean = [(i, text(80), "en", "s", 1) for i in range(30)]
    copies = [(100 + i, clean[3][1], "en", "s", 1) for i in range(5)] + [(110, clean[4][1] + " end", None, "s", 1)]
    leaks = [(200, f"{text(50)} {item} {text(50)}", "en", "s", 1)]
    shared = [(300 + i, f"{text(60)} {passage} {text(60)}", "en", "s", 1) for i in range(3)]
    rejected = [(400, None, "en", "s", None), (401, "1234 56", None, "s", 7), (402, "", "en", None, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + copies + leaks + shared + rejected, schema).repartition(4).write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    # Columns of the user's own, some with names that operators use.
    own = {"kept": "k", "lang_pred": "l", "meta.url": "u", "runs": "r", "document": "d", "n_removed": "n"}
    docs = docs.select("*", *(F.concat(F.lit(v), "doc_id").alias(c) for c, v in own.items()))
    columns = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.dtypes == columns
        assert all(r[c] == f"{v}{r['doc_id']}" for r in docs.collect() for c, v in own.items())
        rows = {r["doc_id"]: r for r in docs.collect()}
        kept.append(set(rows))
    ids = [{r[0] for r in group} for group in (clean, copies, leaks, shared, rejected)]
    assert kept[0] == ids[0] | ids[1] | ids[2] | ids[3]
    assert kept[1] == kept[2] == ids[0] | ids[2] | ids[3]
    assert kept[3] == ids[0] | ids[3]
    assert all(rows[r[0]]["text"] == r[1] for r in clean)
    assert all(rows[300 + i]["text"].endswith(shared[i][1][-20:]) for i in range(3))
    assert passage in rows[300]["text"] and passage not in rows[301]["text"] and passage not in rows[302]["text"]

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in pieces} == kept[3]
    assert all(len(np.frombuffer(r["tokens"], "<u4")) == r["length"] for r in pieces)


def test_characters_cut_in_two(spark):
    data = "aé�\x01a€\x01b\U0001f600�z".encode()
    cuts = [data[:i] + data[j:] for i in range(len(data) + 1) for j in range(i, len(data) + 1)]
    cut = spark.createDataFrame([(bytearray(c),) for c in cuts], "kept binary")
    whole = cut.select("kept", corpus_pipeline._whole_characters(F.col("kept")).alias("text")).collect()
    assert all(r["text"] == bytes(r["kept"]).decode("utf-8", "ignore") for r in whole)
