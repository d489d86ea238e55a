"""Building the 25 models, publishing the 11 marts, and the gated full build.

Staging and intermediate models stay lazy views; the marts are written as
tables. Marts are written layer by layer and each layer reads the stored
previous one, so a fact never recomputes its dimensions and each write cuts
the lineage a lost executor would have to replay.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import repeated_hashes
from forecourt.plans import marts as mm
from forecourt.plans import staging as st
from forecourt.plans.suite import CHECKED_COLUMNS, run_dealership_suite
from forecourt.sources import TableStore, new_run_id, publish_views, row_counts

STAGING_MODELS = (
    "stg_dealerships", "stg_salespeople", "stg_technicians", "stg_customers", "stg_leads", "stg_vehicles",
    "stg_sales_transactions", "stg_parts", "stg_service_orders", "stg_service_line_items", "stg_payments",
)
INTERMEDIATE_MODELS = ("int_customer_dedup", "int_service_order_totals", "int_vehicle_sale_status")
DIMENSIONS = ("dim_dealerships", "dim_salespeople", "dim_technicians", "dim_customers", "dim_vehicles", "dim_parts")
FACTS = ("fct_sales_transactions", "fct_service_line_items", "fct_service_orders")
ROLLUPS = ("mart_sales_performance", "mart_service_revenue")
MARTS = DIMENSIONS + FACTS + ROLLUPS

# Most key hashes that a build broadcasts; they take about 100 MB of an executor's memory.
MOST_REPEATED = 2_000_000

# How many independent tables of one layer are written at once.
WRITE_PARALLELISM = 4


class Models(Mapping[str, DataFrame]):
    """The 25 models over one set of raw tables, each built on first use.

    Building a DataFrame costs driver-side analysis, so a job that needs
    three models does not pay for twenty-five. ``overrides`` replaces models
    by stored tables (for example the written marts). ``repeated`` may give
    the repeated key hashes of raw and staged customers and vehicles.
    """

    def __init__(
        self, raw: Mapping[str, DataFrame], as_of: date, overrides: Mapping[str, DataFrame] | None = None,
        repeated: Mapping[str, DataFrame] | None = None,
    ):
        self.raw = raw
        self.repeated = dict(repeated or {})
        self.as_of = as_of
        self._built: dict[str, DataFrame] = dict(overrides or {})
        self._given = set(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            if name not in _BUILDERS:
                raise KeyError(name)
            self._built[name] = _BUILDERS[name](self)
        return self._built[name]

    def keys_of(self, dimension: str, staged: str) -> DataFrame:
        """The rows whose keys a dimension holds: the stored dimension when there is one, else its staging model.

        A dimension has exactly one row per staged row, so for existence tests
        the staged model gives the same keys without computing the
        dimension's flags and canonical ids.
        """
        return self._built[dimension] if dimension in self._given else self[staged]

    def __iter__(self):
        return iter(ALL_MODELS)

    def __len__(self) -> int:
        return len(ALL_MODELS)


def _stg(fn, table: str):
    return lambda m: fn(m.raw[table])


_BUILDERS = {
    "stg_dealerships": _stg(st.stg_dealerships, "raw_dealerships"),
    "stg_salespeople": _stg(st.stg_salespeople, "raw_salespeople"),
    "stg_technicians": _stg(st.stg_technicians, "raw_technicians"),
    "stg_customers": lambda m: st.stg_customers(m.raw["raw_customers"], m.as_of, m.repeated.get("raw_customers")),
    "stg_leads": _stg(st.stg_leads, "raw_leads"),
    "stg_vehicles": lambda m: st.stg_vehicles(m.raw["raw_vehicles"], m.repeated.get("raw_vehicles")),
    "stg_sales_transactions": _stg(st.stg_sales_transactions, "raw_sales_transactions"),
    "stg_parts": _stg(st.stg_parts, "raw_parts"),
    "stg_service_orders": _stg(st.stg_service_orders, "raw_service_orders"),
    "stg_service_line_items": _stg(st.stg_service_line_items, "raw_service_line_items"),
    "stg_payments": _stg(st.stg_payments, "raw_payments"),
    "int_customer_dedup": lambda m: mm.int_customer_dedup(m["stg_customers"], m.repeated.get("stg_customers")),
    "int_service_order_totals": lambda m: mm.int_service_order_totals(
        m["stg_service_orders"], m["stg_service_line_items"]
    ),
    "int_vehicle_sale_status": lambda m: mm.int_vehicle_sale_status(m["stg_vehicles"], m["stg_sales_transactions"]),
    "dim_dealerships": lambda m: mm.dim_dealerships(m["stg_dealerships"]),
    "dim_salespeople": lambda m: mm.dim_salespeople(m["stg_salespeople"]),
    "dim_technicians": lambda m: mm.dim_technicians(m["stg_technicians"]),
    "dim_customers": lambda m: mm.dim_customers(m["stg_customers"], m.repeated.get("stg_customers")),
    "dim_vehicles": lambda m: mm.dim_vehicles(
        m["stg_vehicles"], m["stg_sales_transactions"], m.repeated.get("stg_vehicles")
    ),
    "dim_parts": lambda m: mm.dim_parts(m["stg_parts"]),
    "fct_sales_transactions": lambda m: mm.fct_sales_transactions(
        m["stg_sales_transactions"], m.keys_of("dim_customers", "stg_customers"),
        m.keys_of("dim_vehicles", "stg_vehicles"),
    ),
    "fct_service_line_items": lambda m: mm.fct_service_line_items(
        m["stg_service_line_items"], m["stg_service_orders"], m.keys_of("dim_technicians", "stg_technicians"),
        m.keys_of("dim_parts", "stg_parts"),
    ),
    "fct_service_orders": lambda m: mm.fct_service_orders(
        m["stg_service_orders"], m.keys_of("dim_technicians", "stg_technicians"),
        mm.priced_lines(m["stg_service_line_items"]),
    ),
    "mart_sales_performance": lambda m: mm.mart_sales_performance(m["fct_sales_transactions"]),
    "mart_service_revenue": lambda m: mm.mart_service_revenue(m["fct_service_orders"]),
}

ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + DIMENSIONS + FACTS + ROLLUPS


def build_models(raw: Mapping[str, DataFrame], as_of: date) -> Models:
    """All 25 models over ``raw``, each a lazy DataFrame built on first access."""
    return Models(raw, as_of)


def find_repeated(
    raw: Mapping[str, DataFrame], store: TableStore, as_of: date, run_id: str,
    tables: Collection[str] = ("customers", "vehicles"),
) -> dict[str, DataFrame]:
    """Store the key hashes that several customers or vehicles share (unpublished), raw and staged.

    With them a build shuffles only the rows that may have companions. Sets
    too large to be broadcast are left out, and all rows are shuffled.
    """
    repeated: dict[str, DataFrame] = {}
    for keys in (
        {"raw_customers": st.CUSTOMER_REENTRY_KEYS, "raw_vehicles": st.VEHICLE_REENTRY_KEYS},
        {"stg_customers": mm.CUSTOMER_MATCH_KEYS, "stg_vehicles": ["vin"]},
    ):
        models = Models(raw, as_of, repeated=repeated)
        hashes = {f"_repeated_{name}": repeated_hashes(raw[name] if name in raw else models[name], columns)
                  for name, columns in keys.items() if name.split("_")[1] in tables}
        stored = _write_layer(store, run_id, hashes)
        repeated |= {name: F.broadcast(stored[f"_repeated_{name}"]) for name in keys if f"_repeated_{name}" in stored
                     and stored[f"_repeated_{name}"].count() <= MOST_REPEATED}
    return repeated


def _write_layer(store: TableStore, run_id: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
        futures = {name: pool.submit(store.write, name, df, run_id) for name, df in tables.items()}
        for f in futures.values():
            f.result()
    return {name: store.read_version(name, run_id, df.schema) for name, df in tables.items()}


def write_marts(
    raw: Mapping[str, DataFrame], store: TableStore, as_of: date, run_id: str
) -> tuple[Models, dict[str, DataFrame]]:
    """Write the 11 marts of one run (unpublished).

    Returns the models with every mart replaced by its stored version, and
    the stored marts.
    """
    repeated = find_repeated(raw, store, as_of, run_id)
    models = Models(raw, as_of, repeated=repeated)
    stored: dict[str, DataFrame] = {}
    for layer in (DIMENSIONS, FACTS, ROLLUPS):
        stored.update(_write_layer(store, run_id, {name: models[name] for name in layer}))
        models = Models(raw, as_of, {**{n: models[n] for n in models._built}, **stored}, repeated)
    return models, stored


def materialize_models(raw: Mapping[str, DataFrame], store: TableStore, as_of: date, run_id: str) -> Models:
    """Write all 25 models of one run (unpublished) and return them as stored tables.

    Checks read every model several times; reading each stored model once
    per check is far cheaper than recomputing its lineage each time.
    """
    layers = (STAGING_MODELS, INTERMEDIATE_MODELS + DIMENSIONS, FACTS, ROLLUPS)
    repeated = find_repeated(raw, store, as_of, run_id)
    models = Models(raw, as_of, repeated=repeated)
    stored: dict[str, DataFrame] = {}
    for layer in layers:
        stored.update(_write_layer(store, run_id, {name: models[name] for name in layer}))
        models = Models(raw, as_of, stored, repeated)
    return models


def store_checked_models(
    raw: Mapping[str, DataFrame], store: TableStore, as_of: date, run_id: str, whole: Collection[str] = ()
) -> Models:
    """Write, of every model that has checks, the columns that they read (unpublished), and return the stored models.

    Models named in ``whole`` are written with all their columns. Dimensions
    and intermediate models are computed from the raw tables, not from the
    stored staging models, which lack most columns.
    """
    def checked(models: Models, names: Collection[str]) -> dict[str, DataFrame]:
        return {name: models[name] if name in whole else models[name].select(*CHECKED_COLUMNS[name])
                for name in names if name in whole or name in CHECKED_COLUMNS}

    first = Models(raw, as_of, repeated=find_repeated(raw, store, as_of, run_id))
    stored = _write_layer(store, run_id, checked(first, STAGING_MODELS + INTERMEDIATE_MODELS + DIMENSIONS))
    dimensions = {name: stored[name] for name in DIMENSIONS}
    stored |= _write_layer(store, run_id, checked(Models(raw, as_of, dimensions), FACTS))
    stored |= _write_layer(store, run_id, checked(Models(raw, as_of, stored), ROLLUPS))
    return Models(raw, as_of, stored)


def store_columns(
    raw: Mapping[str, DataFrame], store: TableStore, as_of: date, run_id: str, columns: Mapping[str, Collection[str]]
) -> Models:
    """Write the given columns of some marts (unpublished), and return the models with these in their place.

    Reports that join several marts then sort the rows of one at a time, not of all in the same task.
    """
    tables = ("customers",) if "dim_customers" in columns else ()
    models = Models(raw, as_of, repeated=find_repeated(raw, store, as_of, run_id, tables) if tables else None)
    return Models(raw, as_of, _write_layer(store, run_id, {name: models[name].select(*c) for name, c in columns.items()}))


def staging_views(models: Models) -> dict[str, DataFrame]:
    """The staging and intermediate models, to publish as temp views."""
    return {name: models[name] for name in STAGING_MODELS + INTERMEDIATE_MODELS}


def mart_counts(stored: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of the stored marts, computed in one job."""
    rows = row_counts({name: stored[name] for name in MARTS}).collect()
    return {r["table_name"]: r["row_count"] for r in rows}


def clean_up_versions(store: TableStore) -> DataFrame:
    """Remove replaced and abandoned versions; per mart, the rows it has and the rows left in storage."""
    store.remove_replaced()
    return store.spark.createDataFrame([(name, store.read(name).count(), store.stored_rows(name)) for name in MARTS],
                                       "table_name string, row_count bigint, stored_rows bigint")


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """A table_name / row_count DataFrame from a mapping."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, row_count bigint")


def build_marts(
    spark: SparkSession, raw: Mapping[str, DataFrame], store: TableStore, as_of: date, run_id: str | None = None
) -> tuple[str, dict[str, DataFrame], DataFrame]:
    """Write and publish the 11 marts; staging and intermediate become temp views.

    Returns (run id, stored marts, a table_name / row_count frame).
    """
    run_id = run_id or new_run_id()
    models, stored = write_marts(raw, store, as_of, run_id)
    publish_views(staging_views(models))
    counts = mart_counts(stored)
    store.publish(run_id, counts)
    return run_id, stored, counts_frame(spark, {n: counts[n] for n in MARTS})


def full_build(
    spark: SparkSession, raw: Mapping[str, DataFrame], store: TableStore, as_of: date, run_id: str | None = None
) -> tuple[bool, DataFrame]:
    """Build everything, run all checks on the stored marts, publish only if no error fails.

    Returns (published, check report with a ``published`` column).
    """
    run_id = run_id or new_run_id()
    models = store_checked_models(raw, store, as_of, run_id, whole=MARTS)
    stored = {name: models[name] for name in MARTS}
    publish_views(staging_views(Models(raw, as_of)))
    report_rows = run_dealership_suite(models).orderBy("check_order").collect()
    blocked = any(r["status"] == "error" for r in report_rows)
    if not blocked:
        store.publish(run_id, mart_counts(stored))
    report = spark.createDataFrame(
        [(r["table_name"], r["check_name"], r["severity"], int(r["failures"]), r["status"]) for r in report_rows],
        "table_name string, check_name string, severity string, failures bigint, status string",
    ).withColumn("run_id", F.lit(run_id)).withColumn("published", F.lit(not blocked))
    return not blocked, report
