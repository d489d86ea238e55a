"""Raw sources, declared schemas and table storage."""

from forecourt.sources.raw import (
    SchemaMismatch,
    load_sources,
    publish_views,
    read_raw_csv,
    read_raw_parquet,
    row_counts,
    validate_schema,
)
from forecourt.sources.schemas import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES
from forecourt.sources.store import TableStore, default_warehouse, new_run_id

__all__ = [
    "RAW_KEYS",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SchemaMismatch",
    "TableStore",
    "default_warehouse",
    "load_sources",
    "new_run_id",
    "publish_views",
    "read_raw_csv",
    "read_raw_parquet",
    "row_counts",
    "validate_schema",
]
