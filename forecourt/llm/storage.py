"""Places for intermediate results that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import checkpoint_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder; nothing exists there yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back.

    The result survives the loss of executors and is computed only once,
    however often it is used.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows, after asking Spark to hand 1,000 rows at a time to Python.

    Spark's default of 10,000 suits short rows; with whole texts each batch
    would take several times the memory. A setting made by the user stays.
    """
    conf = texts.sparkSession.conf
    if conf.get(BATCH_ROWS) == "10000":
        conf.set(BATCH_ROWS, "1000")
    return texts


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use, whatever its case: ``name``, with as many ``_`` as that takes."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def columns_of(df: DataFrame) -> list[Column]:
    """References by name to all columns of ``df``; names may hold dots and backticks."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
