"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept, as a table of the same
columns, and returns what it keeps; the last returns the packed sequences. Columns
that no stage knows are kept as they are, whatever their names.
Between stages the rows are stored in the session's shared checkpoint folder,
so a lost executor never costs more than the present stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import without_benchmark
from forecourt.llm.jobs import PACKED_END_ID, SIMHASH_DISTANCE, SIMHASH_SHINGLE
from forecourt.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from forecourt.llm.packing import pack_documents
from forecourt.llm.simhash_dedup import one_of_each_group
from forecourt.llm.storage import columns_of, stored
from forecourt.llm.substring_dedup import remove_repeated_strings


def _carried(docs: DataFrame) -> DataFrame:
    """What the operators read, and the rest of the row as ``document``, so that no column they add can replace one of it."""
    rest = F.struct(*columns_of(docs)).withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", "lang", rest.alias("document"))


def _delivered(carried: DataFrame, **changed: Column) -> DataFrame:
    """The columns of the documents again, with their text and what a stage changed."""
    document = F.col("document").withField("text", F.col("text"))
    for name, value in changed.items():
        document = document.withField(name, value)
    return carried.select(document.alias("document")).select("document.*")


def _whole_characters(data: Column) -> Column:
    """The text in UTF-8 bytes, without the parts of characters that cuts have left.

    Spark turns such parts into replacement characters. Those that the text
    itself holds are written otherwise meanwhile, and so they stay.
    """
    def put(text: Column, old: str, new: str) -> Column:
        return F.replace(text, F.lit(old), F.lit(new))

    escaped = put(put(data.cast("string"), "\x01", "\x01a"), "\ufffd", "\x01b")
    return put(put(put(F.make_valid_utf8(escaped), "\ufffd", ""), "\x01b", "\ufffd"), "\x01a", "\x01")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; give those without a language the recognised one."""
    found = identify_languages(_carried(docs), learn_profiles(docs)).where(F.col("lang_pred") != UNKNOWN)
    return _delivered(found, lang=F.coalesce("lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return one_of_each_group(docs, SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of 100 bytes and more that occur earlier; drop documents of which nothing is left.

    A cut can fall within a character, whose remaining bytes then go too.
    """
    cut = remove_repeated_strings(_carried(docs), 100).withColumn(
        "text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(_whole_characters(F.col("kept"))))
    return _delivered(cut.where("n_removed = 0 or trim(text) <> ''"), n_chars=F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into power-of-two sequences of at most 1024 tokens."""
    return pack_documents(docs, PACKED_END_ID)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the training sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
