"""Reading the raw tables with declared, validated schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from forecourt.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def validate_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Select the declared columns in order, failing on a missing or mistyped one.

    Extra columns in the file are ignored; nothing is coerced.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


# Sources that were checked: application, paths and declared schemas, to a hash of their files.
_CHECKED: dict[tuple[str, str], tuple] = {}

# A value of each type that no row holds; what a file without the column would read as.
_ABSENT = {"bigint": "-9223372036854775808L", "int": "-2147483648", "double": "-1.7E308D", "string": "'\u0001'"}


def _with_defaults(spark: SparkSession, path: str, defaults: Mapping[str, str], schema: StructType) -> DataFrame:
    """Scan columns of a source, reading ``defaults`` where a file lacks them."""
    fields = [StructField(c, schema[c].dataType, True, {"CURRENT_DEFAULT": v, "EXISTS_DEFAULT": v}) for c, v in defaults.items()]
    return spark.read.schema(StructType(fields)).parquet(path)


def _files_lacking_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The files with rows but without some declared column: ``file``.

    The statistics in a file's footer rule out values that no row holds, so of
    complete files only the footers are read. True and false do occur: columns
    of these are read twice, and what depends on the default is no value.
    """
    file = F.col("_metadata.file_path").alias("file")
    absent = {f.name: _ABSENT[f.dataType.simpleString()] for f in schema if f.dataType != BooleanType()}
    found = _with_defaults(spark, path, absent, schema).where(" or ".join(f"`{c}` = {v}" for c, v in absent.items())).select(file)
    for c in (f.name for f in schema if f.dataType == BooleanType()):
        true, false = (_with_defaults(spark, path, {c: v}, schema).where(F.col(c)).select(file, F.lit(n).alias("n"))
                       for v, n in (("true", 1), ("false", -1)))
        found = found.unionByName(true.unionByName(false).groupBy("file").agg(F.sum("n").alias("n")).where("n <> 0").select("file"))
    return found.distinct()


def _merged_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A source with the columns of all its files, which must agree on their types."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: its files store a column with different types") from error


def check_schemas(spark: SparkSession, sources: Mapping[str, tuple[str, StructType]]) -> None:
    """Fail if any file of the ``sources``, a path and declared schema per name, lacks a column or stores it with another type.

    Executors read the footers. Sources whose files have not changed since the
    application last checked them are not checked again.
    """
    paths = [path for path, _ in sources.values()]
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths)
    held = tuple(listed.agg(F.expr("bit_xor(xxhash64(path, modificationTime, length))"), *(
        F.count_if(F.contains("path", F.lit(path.rstrip("/").split("/")[-1]))) for path in paths)).first())
    key = spark.sparkContext.applicationId, str([(path, schema.json()) for path, schema in sources.values()])
    if _CHECKED.get(key) == held:
        return
    with ThreadPoolExecutor(8) as pool:
        merged = pool.map(lambda name: _merged_schema(spark, sources[name][0], name), sources)
    for name, df in zip(sources, merged):
        validate_schema(df, sources[name][1], name)
    # What the files hold together is what each one holds only if there is a single one.
    several = [_files_lacking_columns(spark, *source) for source, files in zip(sources.values(), held[1:]) if files != 1]
    short = reduce(DataFrame.unionByName, several).take(5) if several else []
    if short:
        raise SchemaMismatch("missing columns in " + ", ".join(sorted(r["file"] for r in short)))
    _CHECKED[key] = held


def read_raw_parquet(spark: SparkSession, path: str, schema: StructType, name: str = "") -> DataFrame:
    """Scan a Parquet source with its declared schema, after checking that all files have it."""
    check_schemas(spark, {name or path: (path, schema)})
    return spark.read.schema(schema).parquet(path)


def read_raw_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headered CSV with the declared types; empty fields become NULL."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where a raw table lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def load_sources(
    spark: SparkSession, root: str, fmt: str = "parquet", tables: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Lazy scans of the raw tables under ``root`` (``<root>/<name>.<fmt>``), by name."""
    sources = {name: (source_path(root, name, fmt), RAW_SCHEMAS[name]) for name in tables}
    if fmt == "csv":
        return {name: read_raw_csv(spark, path, schema) for name, (path, schema) in sources.items()}
    check_schemas(spark, sources)
    return {name: spark.read.schema(schema).parquet(path) for name, (path, schema) in sources.items()}


def publish_views(models: Mapping[str, DataFrame]) -> None:
    """Make DataFrames queryable by name through ``spark.sql`` without storing them."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and its row count, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
