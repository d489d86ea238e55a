"""Versioned table storage with atomic publication.

Each run writes its tables into fresh directories ``<root>/<table>/v_<run_id>``
and never touches earlier versions. A run becomes visible only when it is
published: one small file in its own folder under ``<root>/_publications``,
committed as a single job. Readers take the latest published version, so a failed or
unpublished run never leaves a partial table behind.

A table may also be kept in numbered parts, each with a version of its own
(``forecourt.sources.revision``); readers then take every part's latest one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forecourt.session import shared_warehouse

PUBLICATIONS = "_publications"
PART = "part_no"
WAREHOUSE_CONF = "spark.forecourt.warehouse"

_LOG_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("run_id", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("published_at", StringType(), False),
    StructField("part", LongType(), True),
])

# Version folders that this process wrote: the only ones it may delete.
_WRITTEN: set[str] = set()


def new_run_id() -> str:
    """A sortable, unique id for one build."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def default_warehouse(spark: SparkSession) -> str:
    """The store root from the session: ``spark.forecourt.warehouse``, else under the SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return shared_warehouse(spark) + "/forecourt"


class TableStore:
    """Tables written per run and published atomically."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_warehouse(spark)).rstrip("/")

    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/v_{run_id}"

    def write(self, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write one table version; the path is new, so nothing existing is replaced."""
        path = self.version_path(table, run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        _WRITTEN.add(path)
        writer.parquet(path)
        return path

    def read_version(self, table: str, run_id: str, schema=None) -> DataFrame:
        """One stored version; passing the known schema skips the schema-inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.version_path(table, run_id))

    def publish(self, run_id: str, row_counts: Mapping[str, int | None]) -> None:
        """Make the run's tables current in one committed write."""
        self.publish_all([(name, run_id, None if n is None else int(n), None) for name, n in row_counts.items()])

    def publish_all(self, entries: Iterable[tuple[str, str, int | None, int | None]]) -> None:
        """Make versions current, given as (table, run id, row count, part or None for a whole table).

        A part published with a row count of 0 is empty and has no files.

        Each publication is its own folder, so concurrent publishers never
        share a commit; an unfinished one holds only hidden files, which
        readers skip.
        """
        seconds, fraction = divmod(time.time_ns(), 1_000_000_000)
        now = time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime(seconds)) + f".{fraction:09d}"
        rows = [(name, run_id, n, now, part) for name, run_id, n, part in entries]
        log = self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
        log.write.mode("errorifexists").parquet(f"{self.root}/{PUBLICATIONS}/p_{uuid.uuid4().hex}")

    def publications(self) -> DataFrame:
        """Every publication; none if nothing was ever published.

        Only a missing folder means that. Any other error is raised, or a merge
        would take the table for new and drop the rows it holds.
        """
        path = f"{self.root}/{PUBLICATIONS}"
        try:
            return self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def current_run(self, table: str) -> str | None:
        """The run id of the latest published version of a table, or None."""
        row = (
            self.publications()
            .where(F.col("table_name") == table)
            .orderBy(F.col("published_at").desc(), F.col("run_id").desc())
            .select("run_id")
            .limit(1)
            .collect()
        )
        return row[0]["run_id"] if row else None

    def current_parts(self, table: str) -> dict[int | None, str]:
        """The run that wrote each part's current version; a table stored whole is its only part, None.

        A whole version replaces all parts published before it, and parts a whole version before them.
        """
        rows = self.publications().where(F.col("table_name") == table).groupBy("part").agg(
            F.max_by(F.struct("run_id", "row_count", "published_at"), F.struct("published_at", "run_id")).alias("last")
        ).collect()
        latest = {r["part"]: r["last"] for r in rows}
        whole = latest.pop(None, None)
        later = {p: v for p, v in latest.items() if whole is None or v["published_at"] > whole["published_at"]}
        if whole is not None and not later:
            return {None: whole["run_id"]}
        return {p: v["run_id"] for p, v in later.items() if v["row_count"] != 0}

    def part_path(self, table: str, run_id: str, part: int | None) -> str:
        path = self.version_path(table, run_id)
        return path if part is None else f"{path}/{PART}={part}"

    def read_parts(self, table: str, parts: Mapping[int | None, str]) -> DataFrame:
        """The given parts of a table, each in the version of the given run."""
        return self.spark.read.parquet(*[self.part_path(table, run, part) for part, run in parts.items()])

    def read(self, table: str) -> DataFrame:
        """The latest published version of a table."""
        parts = self.current_parts(table)
        if not parts:
            raise FileNotFoundError(f"no published version of {table} under {self.root}")
        return self.read_parts(table, parts)

    def exists(self, table: str) -> bool:
        return self.current_run(table) is not None

    def published_runs(self, table: str) -> list[str]:
        """Every published run id of a table, oldest first."""
        rows = (self.publications().where(F.col("table_name") == table)
                .orderBy("published_at", "run_id").select("run_id").collect())
        return [r["run_id"] for r in rows]

    def remove_replaced(self) -> list[str]:
        """Delete versions that are no longer or never were published, and return their paths.

        Only versions written by this process are deleted; call it when no
        build of it is under way. If the publications can't be read, it fails
        and deletes nothing.
        """
        tables = [r["table_name"] for r in self.publications().select("table_name").distinct().collect()]
        current = {self.part_path(t, run, part) for t in tables for part, run in self.current_parts(t).items()}
        stale = sorted(p for p in _WRITTEN if p.startswith(f"{self.root}/") and p not in current)
        context = self.spark.sparkContext
        for p in stale:
            path = context._jvm.org.apache.hadoop.fs.Path(p)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            _WRITTEN.discard(p)
        return stale

    def write_parts(self, table: str, df: DataFrame, run_id: str) -> set[int]:
        """Write a version in parts by the column ``part_no``; returns the parts that have rows."""
        path = self.write(table, df.repartition(PART), run_id, [PART])
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        names = [f.getPath().getName() for f in folder.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(folder)]
        parts = {int(n.split("=")[1]) for n in names if n.startswith(f"{PART}=")}
        _WRITTEN.discard(path)
        _WRITTEN.update(self.part_path(table, run_id, part) for part in parts)
        return parts

    def write_part(self, table: str, df: DataFrame, run_id: str, part: int) -> None:
        """Write all of ``df`` as one part of a table, in as many files as it has partitions."""
        path = self.part_path(table, run_id, part)
        _WRITTEN.add(path)
        df.write.mode("errorifexists").parquet(path)

    def stored_rows(self, table: str) -> int:
        """Rows in all versions of a table that lie in storage, published or not."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/{table}").count()

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: list[str],
        run_id: str,
        deletes: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``changes`` by ``keys`` (NULL equal to NULL) into a new published version.

        Rows of the current version whose keys appear in ``changes`` or in
        ``deletes`` are replaced or removed. Applying the same changes twice
        gives the same table, so a replayed batch changes nothing.
        """
        if self.exists(table):
            current = self.read(table).select(*changes.columns)
            drop_keys = changes.select(*keys)
            if deletes is not None:
                drop_keys = drop_keys.unionByName(deletes.select(*keys))
            drop_keys = drop_keys.distinct()
            cond = None
            for k in keys:
                c = current[k].eqNullSafe(drop_keys[k])
                cond = c if cond is None else cond & c
            merged = current.join(drop_keys, cond, "left_anti").unionByName(changes)
        else:
            merged = changes
        self.write(table, merged, run_id)
        stored = self.read_version(table, run_id, merged.schema)
        self.publish(run_id, {table: None})
        return stored
