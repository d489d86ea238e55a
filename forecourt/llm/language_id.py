"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams of one to three characters,
in order. A document's own most frequent n-grams are compared with each
profile: every n-gram adds the difference between its two ranks, or the
profile's size if the profile lacks it. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forecourt.llm.storage import in_small_batches, unused_name
from forecourt.llm.tokens import forget_encoders, slices

#: N-grams in a profile and, at most, taken of a document.
PROFILE_SIZE = 400
UNKNOWN = "und"
#: Stands for the white space, digits and signs between two words.
GAP = 1


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, packed into integers in ascending order, and their counts.

    Letter case is ignored. N-grams reach over the start and the end of a
    word, not over two words.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate([[GAP], np.where(letter, codes, GAP), [GAP]])
    codes = codes[np.concatenate([[True], (codes[1:] != GAP) | (codes[:-1] != GAP)])]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != GAP]
    return np.unique(np.concatenate([codes[codes != GAP], pairs, triples]), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties in the order of the n-grams."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, counted over the whole texts of all documents.

    Reads ``text`` and ``lang``; rows with a null in either are passed over.
    Only ``size`` n-grams per language reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        totals: dict[str, list] = {}
        for batch in batches:
            for part in slices(batch, size=500_000):
                for lang, texts in part.to_pandas().groupby("lang")["text"]:
                    grams, counts = ngrams("\n".join(texts))
                    if lang in totals:
                        grams, at = np.unique(np.concatenate([totals[lang][0], grams]), return_inverse=True)
                        counts = np.bincount(at, np.concatenate([totals[lang][1], counts])).astype(np.int64)
                    totals[lang] = [grams, counts]
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counted = in_small_batches(docs).select("lang", "text").dropna().mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class Profiles:
    """Profiles laid out to compare a document with all languages at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=1)
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *(profiles[x] for x in self.langs)])).astype(np.int64)
        # The last row is for n-grams that no profile has; -1: not in this profile.
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 less its distance as a share of the largest possible one."""
        top = _ranked(*ngrams(text or ""), self.size)
        if not len(top) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        known = np.append(self.grams, -1)[at] == top
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / (self.size * len(top)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to the columns of ``docs``, by the whole ``text``.

    A text that is null or has no letters gets ``und`` and 0, as every text
    does when there are no profiles. Of equally near languages the first by
    name wins. Columns of these names are replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))

    @F.pandas_udf("lang_pred string, lang_score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        forget_encoders()
        return pd.DataFrame([table.value.nearest(t) for t in texts], columns=["lang_pred", "lang_score"])

    docs = in_small_batches(docs).drop("lang_pred", "lang_score")
    found = unused_name(docs, "nearest")
    return docs.withColumn(found, nearest("text")).select("*", f"{found}.lang_pred", f"{found}.lang_score").drop(found)
