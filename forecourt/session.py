"""Session-level settings the jobs read: the as-of date and the checkpoint folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

AS_OF_CONF = "spark.forecourt.asOf"
# Reports are reproducible: unless told otherwise they are computed as of the
# day after the last event time in the delivered extract.
DEFAULT_AS_OF = date(2026, 1, 1)


def resolve_as_of(spark: SparkSession, as_of: date | str | None = None) -> date:
    """Explicit ``as_of``, else the ``spark.forecourt.asOf`` setting, else ``DEFAULT_AS_OF``."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = date.fromisoformat(as_of)
    return as_of


def shared_warehouse(spark: SparkSession) -> str:
    """The SQL warehouse folder, if executors can share it.

    A cluster that names no warehouse would write to each machine's own disk;
    that is refused.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    named = spark.sparkContext.getConf().get("spark.sql.warehouse.dir", None)
    if not named and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set spark.sql.warehouse.dir or a folder of its own: {folder} is not shared by the cluster")
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run), one is set under the session's
    SQL warehouse folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = shared_warehouse(spark) + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage by writing the rows to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
