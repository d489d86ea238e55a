"""Runnable jobs over a folder of corpus tables.

Each takes a SparkSession and the folder that holds ``documents.parquet`` and
its sister tables, applies one operator to the whole table and returns a
digest of its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_benchmark_passages
from forecourt.llm.embedding_dedup import embedding_groups
from forecourt.llm.html_extract import extract_main_text
from forecourt.llm.language_id import identify_languages, learn_profiles
from forecourt.llm.packing import pack_documents
from forecourt.llm.passage_dedup import remove_repeated_passages as remove_passages
from forecourt.llm.quality import document_features, learn_quality, score_quality
from forecourt.llm.sharding import assign_shards
from forecourt.llm.simhash_dedup import simhash_groups
from forecourt.llm.storage import shared_path
from forecourt.llm.substring_dedup import remove_repeated_strings
from forecourt.llm.token_files import count_from_first_file, read_token_files, write_token_files

#: Cosine from which embeddings are near duplicates.
EMBEDDING_COSINE = 0.93
#: Words of a shingle and differing bits, at most, of near duplicates by SimHash.
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 4, 4
#: Closes each document in token files and in packed sequences.
FILE_END_ID, PACKED_END_ID = 2, 0


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal the documents into sixteen shards of nearly equal bytes, equal texts together."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to binary files and describe what the files hold."""
    path = shared_path(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), path, FILE_END_ID)
    stored_ids = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return count_from_first_file(stored_ids, path)


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Cut every document into power-of-two sequences of at most 1024 tokens."""
    return pack_documents(_table(spark, root, "documents"), PACKED_END_ID).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash_groups(_table(spark, root, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return _table(spark, root, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def held_out() -> Column:
    """Whether a document is kept from training, to measure accuracy: a third of them, by the hash of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, by profiles learnt from the labelled documents that are not held out."""
    docs = _table(spark, root, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_languages(docs, profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def group_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near duplicates and their group."""
    return embedding_groups(_table(spark, root, "embeddings"), EMBEDDING_COSINE).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the passage's place and similarity."""
    return find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occur earlier."""
    return remove_repeated_strings(_table(spark, root, "documents"), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that occur earlier."""
    return remove_passages(_table(spark, root, "documents"), 20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being good and whether it is kept, learnt from labels that are not held out."""
    features = document_features(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return score_quality(features, learn_quality(features.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))
