"""Co-trained quality scores: accuracy on held-out labels, and odd input."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forecourt.llm import quality
from forecourt.llm.jobs import score_document_quality
from forecourt.llm.quality import QualityModel, document_features, learn_quality, score_quality


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").withColumn("good", F.expr("quality = 1 and toxic = 0"))
    scored = score_document_quality(spark, root)
    right, n, kept = scored.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("good") == F.col("keep")).cast("int")), F.count("*"),
        F.avg(F.when(F.col("good"), F.col("keep").cast("int")))).first()
    print("accuracy", right, n, kept)
    assert n > 900 and right > 0.94 and kept > 0.97


def test_views_teach_each_other(spark, monkeypatch):
    rng = np.random.default_rng(3)
    good = rng.integers(0, 2, 4000)
    # Made-up features: 150 words tell each class apart, too many for the few labels; the metadata is right 97 times in 100.
    content = [np.unique(np.append(rng.integers(1000, 1400, 5), g * 200 + rng.integers(0, 150, 3))) for g in good]
    metadata = [np.array([g if rng.random() < 0.97 else 1 - g]) for g in good]
    rows = spark.createDataFrame(
        [(i, float(good[i]) if i < 400 else None, i < 400 and i % 4 == 0, content[i].tolist(), metadata[i].tolist()) for i in range(4000)],
        "doc_id long, good double, check boolean, content array<int>, metadata array<int>").repartition(4).cache()

    def accuracy():
        model = QualityModel(rows)
        views = [pa.array(view, pa.list_(pa.int32())) for view in (content, metadata)]
        return [((x >= 0) == good)[400:].mean() for x in (model.views[0].log_odds(views[0]), model.score(views) - 0.5)]

    taught = accuracy()
    monkeypatch.setattr(quality, "ROUNDS", 0)
    alone = accuracy()
    assert taught[0] > alone[0] + 0.01 and taught[0] > 0.97 and taught[1] > 0.97


def test_odd_rows(spark):
    rows = [(i, f"good words number {i}" if i % 2 else f"bad stuff {i} !!", "s", None) for i in range(120)]
    rows += [(500, None, "s", "en"), (501, " ", None, None), (None, "good words", "s", None), (3, rows[3][1], "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(100)] + [(1, 1, 0), (7, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")

    def scored(docs, labels):
        features = document_features(docs, labels)
        return score_quality(features, learn_quality(features))

    out = scored(docs, labels)
    assert out.count() == len(rows)
    score = {r["doc_id"]: r["quality_score"] for r in out.collect()}
    assert score[500] == score[501] == 0 and score[None] > 0.5
    assert all((score[i] > 0.5) == bool(i % 2) for i in range(120))
    assert {r["quality_score"] for r in scored(docs, labels.limit(0)).collect()} == {0.5, 0.0}
    assert scored(docs.limit(0), labels).count() == 0


def test_every_unlabelled_document_can_teach(spark, monkeypatch):
    counts = []
    lesson = quality._lesson
    monkeypatch.setattr(quality, "_lesson", lambda *args: counts.append(args[4]) or lesson(*args))
    monkeypatch.setattr(quality, "ROUNDS", 1)
    docs = spark.range(12_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 'fine words', 'bad stuff !!') text", "'s' source", "'en' lang")
    learn_quality(document_features(docs, spark.range(200).selectExpr("id doc_id", "int(id % 2 = 0) quality", "0 toxic")))
    assert counts == [1180, 1180]
