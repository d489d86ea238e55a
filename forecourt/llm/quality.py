"""Document quality by co-training a content classifier and a metadata classifier.

The content view of a document is its words and signs, the metadata view its
source, language and layout. Each view has a logistic classifier of its own. In
every round each classifier labels the unlabelled documents it is surest of for
the other one to learn from. In the end the views' scores are calibrated on
labelled documents that neither has seen, and combined.

All documents take part, and none leaves the executors. Their features are
computed once and hashed into FEATURES slots, whatever the number of words. Each
slot counts by the evidence for it: how far its documents are from the usual share
of good ones, beyond what chance explains. To fit, every task goes through its documents in small steps,
starting from the weights so far; the tasks' weights are then averaged, each by
how often the task saw the feature. Which documents a classifier labels follows from its scores, so
a round is kept as two small models and their limits. Only the calibration uses
a sample of the labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import in_small_batches, stored

#: Labelled documents that are used to calibrate, at most.
CALIBRATION_SAMPLE = 5_000
ROUNDS = 3
#: Of the unlabelled documents, the part labelled per round and view, and the probability needed.
LABELLED_PER_ROUND, SURE = 0.1, 0.95
#: What a label that a view was taught counts, against 1 for a given one.
TRUST = 0.2
#: Slots that features are hashed into; two bytes tell them apart.
FEATURES = 1 << 16
#: Standard deviations from the usual share that may be chance, and those that give a feature its full effect.
CHANCE, FULL_EVIDENCE = 2, 10
#: How a view is fitted: times through the data, documents in a step, length of a step, and pull of the weights to zero.
PASSES, STEP_DOCUMENTS, STEP, DECAY = 4, 16, 1.0, 1e-4
VIEWS = ("content", "metadata")
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _hashed(names) -> np.ndarray:
    return np.unique(np.fromiter((crc32(n.encode("utf-8", "replace")) for n in names), np.int64) % FEATURES).astype(np.uint16).view(np.int16)


def _steps(name: str, value: float) -> list[str]:
    """A feature for every whole number up to the value."""
    return [f"{name} from {k}" for k in range(1, 1 + min(int(value), 20))]


def content_features(text: str) -> np.ndarray:
    """Hashes of a text's distinct words in lower case, their beginnings, its signs, and how much one word prevails."""
    counts = Counter(text.lower().split())
    words = {w.strip(PUNCTUATION) for w in counts}
    prevails = max(counts.values(), default=0) / max(counts.total(), 5)
    signs = {c for c in set(text) if not c.isalnum() and not c.isspace()}
    return _hashed([*words, *{f"{w[:5]} ..." for w in words if len(w) > 5}, *(f"sign {c}" for c in signs),
                    *_steps("prevails", 10 * prevails)])


def metadata_features(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Hashes of a document's source, language and layout, the latter in steps."""
    n, counts = max(len(text), 1), Counter(text)
    lines = counts["\n"] + 1
    letters = sum(k for c, k in counts.items() if c.isalpha())
    capitals = sum(k for c, k in counts.items() if c.isupper())
    signs = sum(k for c, k in counts.items() if not c.isalnum() and not c.isspace())
    spaces = sum(k for c, k in counts.items() if c.isspace())
    steps = {"length": math.log2(n), "line length": math.log2(n / lines), "signs": 40 * signs / n,
             "capitals": 20 * capitals / max(letters, 1), "word length": n / (spaces + 1),
             "digits": 40 * (n - letters - signs - spaces) / n}
    return _hashed([f"source {source}", f"language {lang}", *(step for k, v in steps.items() for step in _steps(k, v))])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _newton(sums: Callable, penalty: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression; ``sums`` gives curvature and gradient of the data, side by side."""
    w = np.zeros(len(penalty))
    for _ in range(12):
        both = sums(w)
        step = np.linalg.solve(both[:, :-1] + np.diag(penalty), both[:, -1] + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    p = _sigmoid(x @ w)
    return np.column_stack([(x * (p * (1 - p) + 1e-6).astype(x.dtype)[:, None]).T @ x, x.T @ (p - y)])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights and, last, the intercept."""
    return _newton(lambda w: _sums(x, y, w), np.append(np.full(x.shape[1], ridge), 1e-3))


class View(NamedTuple):
    """A logistic classifier over the presence of hashed features. It has no intercept; the calibration adds one."""

    weights: np.ndarray

    def log_odds(self, rows: pa.Array) -> np.ndarray:
        row, feature = _flat(rows)
        return np.bincount(row, self.weights[feature], len(rows))


class Lesson(NamedTuple):
    """What a view teaches the other one: documents from ``high`` on are good, those up to ``low`` are bad."""

    teacher: int
    view: View
    low: float
    high: float


def _flat(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every feature."""
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(rows)), lengths), rows.flatten().to_numpy(zero_copy_only=False).astype(np.uint16)


def _ranked(batch: pa.RecordBatch, teacher: int, view: View) -> np.ndarray:
    """Log odds, with equal ones spread a little by the document's id."""
    ids = batch.column("doc_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return view.log_odds(batch.column(VIEWS[teacher])) + (ids >> np.uint64(40)) / 2**24 * 0.05


def _taught(batch: pa.RecordBatch, pupil: int, lessons: list[Lesson]) -> np.ndarray:
    """The labels a view learns from: 1 good, 0 bad, NaN none."""
    good = batch.column("good").to_numpy(zero_copy_only=False).astype(float)
    open_ = np.isnan(good)
    good[batch.column("check").to_numpy(zero_copy_only=False)] = np.nan
    for teacher, view, low, high in lessons:
        if teacher != pupil:
            odds = _ranked(batch, teacher, view)
            good[open_ & (odds >= high)], good[open_ & (odds <= low)] = 1, 0
            open_ &= np.isnan(good)
    return good


class _Descent:
    """Adaptive gradient descent of one view, over the documents of one task."""

    def __init__(self, weights: np.ndarray, effect: np.ndarray):
        self.weights, self.effect = weights.copy(), effect
        self.speed, self.seen = np.full(len(weights), 1e-2), np.zeros(len(weights))

    def learn(self, rows: pa.Array, good: np.ndarray, trust: np.ndarray) -> None:
        """Take a step for every few documents."""
        row, feature = _flat(rows)
        edges = np.searchsorted(row, np.arange(0, len(rows) + STEP_DOCUMENTS, STEP_DOCUMENTS))
        for k, (begin, end) in enumerate(zip(edges, edges[1:])):
            y = good[k * STEP_DOCUMENTS:(k + 1) * STEP_DOCUMENTS]
            own, of = feature[begin:end], row[begin:end] - k * STEP_DOCUMENTS
            error = _sigmoid(np.bincount(of, self.weights[own] * self.effect[own], len(y))) - y
            error *= trust[k * STEP_DOCUMENTS:(k + 1) * STEP_DOCUMENTS]
            used, place, times = np.unique(own, return_inverse=True, return_counts=True)
            slope = np.bincount(place, error[of], len(used)) * self.effect[used] + DECAY * times * self.weights[used]
            self.speed[used] += slope * slope
            self.weights[used] -= STEP * slope / np.sqrt(self.speed[used])
            self.seen[used] += times


def _labelled(
    batch: pa.RecordBatch, lessons: list[Lesson], counted: list[Lesson] | None = None
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """For each view, its features of the documents that it has a label for, the labels, and what they count.

    Documents that had a label after the lessons ``counted`` are left out.
    """
    trust = np.where(batch.column("good").is_valid().to_numpy(zero_copy_only=False), 1, TRUST)
    for pupil, name in enumerate(VIEWS):
        good = _taught(batch, pupil, lessons)
        at = np.flatnonzero(~np.isnan(good) & (counted is None or np.isnan(_taught(batch, pupil, counted or []))))
        yield pupil, batch.column(name).take(pa.array(at)), good[at], trust[at]


def _summed(rows: DataFrame, of_task: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Two sums per view and feature over what ``of_task`` finds: one row for each slot at most, however many documents there are."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pupil, (a, b) in enumerate(of_task(batches)):
            used = np.flatnonzero(a)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), pupil, np.int32)), pa.array(used.astype(np.int32)),
                                              pa.array(a[used].astype(np.float32)), pa.array(b[used].astype(np.float32))],
                                             ["pupil", "feature", "a", "b"])

    found = rows.mapInArrow(listed, "pupil int, feature int, a float, b float").groupBy("pupil", "feature").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    sums = np.zeros((2, len(VIEWS), FEATURES + 1))
    sums[:, found["pupil"].to_numpy(), found["feature"].to_numpy()] = found["a"].to_numpy(), found["b"].to_numpy()
    return sums[0], sums[1]


def _counted(rows: DataFrame, lessons: list[Lesson], before: list[Lesson] | None) -> np.ndarray:
    """Labelled documents per view and feature, and the good ones of them, without those labelled ``before``."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((len(VIEWS), 2, FEATURES + 1))
        for batch in batches:
            for pupil, own, good, trust in _labelled(batch, lessons, before):
                row, feature = _flat(own)
                sums[pupil, :, :-1] += [np.bincount(feature, of[row], FEATURES) for of in (trust, good * trust)]
                sums[pupil, :, -1] += trust.sum(), (good * trust).sum()
        return sums

    return np.stack(_summed(rows, count))


def _fit(rows: DataFrame, lessons: list[Lesson], counts: np.ndarray) -> list[View]:
    """Fit both views, each on all documents with a label, given or taught; ``counts`` describes these."""
    n, good = counts
    share = good[:, -1:] / np.maximum(n[:, -1:], 1)
    apart = np.abs(good - n * share) / np.sqrt(n * share * (1 - share) + 1e-9)
    effect = np.clip((apart - CHANCE) / (FULL_EVIDENCE - CHANCE), 0, 1).astype(np.float32)
    weights = np.zeros(n.shape, np.float32)
    for _ in range(PASSES):
        def descend(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> list[tuple[np.ndarray, np.ndarray]]:
            fits = [_Descent(*view) for view in zip(start.astype(float), effect)]
            for batch in batches:
                for pupil, own, good, trust in _labelled(batch, lessons):
                    fits[pupil].learn(own, good, trust)
            for fit in fits:
                fit.seen[fit.effect == 0] = 0
            return [(fit.seen, fit.seen * fit.weights) for fit in fits]

        seen, weighted = _summed(rows, descend)
        weights = (weighted / np.maximum(seen, 1)).astype(np.float32)
    return [View(w[:-1]) for w in weights * effect]


def _lesson(rows: DataFrame, teacher: int, view: View, lessons: list[Lesson], n: float, share: float) -> Lesson:
    """Have a view label the ``n`` documents it is surest of, among all that the other has no label for.

    Fewer if it is sure of too few of a kind: labels of mostly one kind would
    tilt the other view towards it.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            open_ = np.isnan(_taught(batch, 1 - teacher, lessons)) & ~batch.column("check").to_numpy(zero_copy_only=False)
            step, k = np.unique(np.floor(np.clip(_ranked(batch, teacher, view)[open_], -30, 30) * 1000), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(k.astype(np.int64))], ["step", "k"])

    # At most 60,001 steps.
    steps = rows.mapInArrow(spread, "step double, k long").groupBy("step").agg(F.sum("k").alias("k")).toPandas().sort_values("step")
    step, k = steps["step"].to_numpy() / 1000, steps["k"].to_numpy()
    sure = math.log(SURE / (1 - SURE))
    n = min(n, k[step >= sure].sum() / share, k[step < -sure].sum() / (1 - share))
    low, high = step[np.cumsum(k) <= n * (1 - share)], step[np.cumsum(k[::-1])[::-1] <= n * share]
    return Lesson(teacher, view, min(low.max(initial=-np.inf) + 0.001, -sure), max(high.min(initial=np.inf), sure))


class QualityModel:
    """Two co-trained views and how their scores are combined."""

    def __init__(self, rows: DataFrame):
        """Fit on ``doc_id``, ``good`` (1, 0 or null), ``check``, and each document's features in either view.

        Labelled documents with ``check`` are kept for the calibration.
        """
        found = {(r["check"], r["good"]): r["count"] for r in rows.groupBy("check", "good").count().collect()}
        known = {k: n for k, n in found.items() if k[1] is not None}
        self.constant = None
        if sum(known.values()) < 20 or len(known) < 4:
            self.constant = sum(good * n for (_, good), n in known.items()) / sum(known.values()) if known else 0.5
            return
        share = known[False, 1] / (known[False, 0] + known[False, 1])
        pool, lessons = found.get((False, None), 0), []
        counts = _counted(rows, lessons, None)
        for turn in range(ROUNDS + 1):
            self.views = _fit(rows, lessons, counts)
            if turn == ROUNDS or not pool:
                break
            before, lessons = lessons, lessons + [_lesson(rows, k, self.views[k], lessons, LABELLED_PER_ROUND * pool, share) for k in (0, 1)]
            counts = counts + _counted(rows, lessons, before)
        views = self.views

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch.column("good"), *(
                    pa.array(view.log_odds(batch.column(name))) for name, view in zip(VIEWS, views))], ["good", *VIEWS])

        check = rows.where("check").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(CALIBRATION_SAMPLE).mapInArrow(
            score, "good double, content double, metadata double").toPandas()
        odds, good = [check[name].to_numpy() for name in VIEWS], check["good"].to_numpy()
        self.calibration = [_logistic(o[:, None], good, 1e-2) for o in odds]
        self.combination = _logistic(self._calibrated(odds), good, 1e-2)

    def _calibrated(self, odds: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.clip(o * a + b, -15, 15) for o, (a, b) in zip(odds, self.calibration)])

    def score(self, views: list[pa.Array]) -> np.ndarray:
        """The probability that each document is good, from its features in either view."""
        if self.constant is not None:
            return np.full(len(views[0]), self.constant)
        both = self._calibrated([model.log_odds(view) for model, view in zip(self.views, views)])
        return _sigmoid(both @ self.combination[:-1] + self.combination[-1])


def document_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The features and the label of every document, stored: what fitting and scoring need, without the texts.

    Reads the whole ``text``, ``source`` and ``lang``. A document is good if its
    quality is 1 and it isn't marked as toxic. Labels with a null quality are
    passed over; of several labels for a document the worst counts. Returns
    ``doc_id``, ``blank`` (text is null or only white space), the features in
    either view, ``good`` (1, 0 or null) and ``check``, which keeps a quarter of
    the labelled documents for the calibration.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    marks = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min(good).alias("good"))

    def features(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        return pd.DataFrame({"content": list(map(content_features, texts)), "metadata": list(map(metadata_features, texts, sources, langs)),
                             "blank": [not t.strip() for t in texts]})

    of = F.pandas_udf(features, "content array<short>, metadata array<short>, blank boolean")
    rows = in_small_batches(docs).select("doc_id", of("text", "source", "lang").alias("f")).select("doc_id", "f.*")
    check = F.col("good").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    # Labels grow with the documents, so they are never sent whole to every task.
    return stored(rows.join(marks.hint("merge"), "doc_id", "left").withColumn("check", check), "document-features")


def learn_quality(features: DataFrame) -> QualityModel:
    """Fit on the labelled and the unlabelled among ``document_features``.

    Only weights, counts and a sample of scores reach the driver.
    """
    return QualityModel(features.where("doc_id is not null and not blank"))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``quality_score``, the probability that a document is good, for every row of ``document_features``.

    A text that is null or only white space scores 0. Without labels of both
    kinds to learn from, all others score the share of good labels.
    """
    shared = features.sparkSession.sparkContext.broadcast(model)
    score = F.arrow_udf(lambda content, metadata: pa.array(shared.value.score([content, metadata])), "double")
    return features.select("doc_id", F.when(F.col("blank"), 0.0).otherwise(score(*VIEWS)).alias("quality_score"))
