"""Incremental refresh of the marts as raw rows arrive in batches.

Every batch is first recorded in a ledger of raw rows, once: a batch id that
is already recorded is not appended again, so a rerun or a restart after a
stop neither loses nor doubles rows. A refresh then takes the recorded batches
that it hasn't seen and, mart by mart, works out which rows they can change:

* customers and vehicles: those that arrived, those they re-enter or that
  re-enter them, and those that share their contact fields or VIN;
* sales: the bookings that arrived, and those that name a customer or vehicle
  that is new or gone;
* service orders and lines: the orders that arrived or got lines, and those
  of new technicians and parts;
* rollups: the groups of all facts that changed.

Only these rows are computed anew, and only the parts of a mart in which they
differ from the stored ones are written. All marts change in one publication.
Every mart then equals a full build over all rows received.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.operators import repeated_hashes
from forecourt.plans import marts as mm
from forecourt.plans import staging as st
from forecourt.plans.build import MARTS, MOST_REPEATED, Models
from forecourt.sources import RAW_SCHEMAS, RAW_TABLES, TableStore, new_run_id
from forecourt.sources.revision import Revision, with_keys_of

BATCH_MARKER = "_raw_batch"
REFRESHED = "_refreshed"
ORDERS_UPSERTED = "_orders_upserted"
AS_OF = "_as_of_"
# Separates a batch id from the id of one attempt at writing it.
ATTEMPT_SEP = "~"
# Ids that share one part of a stored mart: a part then holds some hundred megabytes.
IDS_PER_PART = 2_000_000

# How many marts are refreshed at the same time; each holds plans and broadcast tables in the driver's memory.
MARTS_AT_ONCE = 2

# Dimensions whose rows depend on nothing but their own raw row.
PLAIN_DIMENSIONS = {
    "dim_dealerships": ("raw_dealerships", "dealership_id"),
    "dim_salespeople": ("raw_salespeople", "salesperson_id"),
    "dim_technicians": ("raw_technicians", "technician_id"),
    "dim_parts": ("raw_parts", "part_id"),
}


def _ledger_table(name: str) -> str:
    return f"_ledger_{name}"


def attempt_id(batch_id: str) -> str:
    """A fresh id for one attempt at a batch; retries never reuse a path."""
    return f"{batch_id}{ATTEMPT_SEP}{new_run_id()}"


def _batch_of(run_id: str) -> str:
    return run_id.split(ATTEMPT_SEP)[0]


class RawLedger:
    """The raw rows received so far, stored per batch and committed by one publication."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def batches(self) -> list[str]:
        """The committed attempt of every recorded batch, oldest first."""
        seen: dict[str, str] = {}
        for run in self.store.published_runs(BATCH_MARKER):
            seen.setdefault(_batch_of(run), run)
        return list(seen.values())

    def has_batch(self, batch_id: str) -> bool:
        return any(_batch_of(run) == batch_id for run in self.store.published_runs(BATCH_MARKER))

    def append(self, batch_id: str, tables: Mapping[str, DataFrame]) -> bool:
        """Record a batch; returns False (and writes nothing) if it was recorded before."""
        if self.has_batch(batch_id):
            return False
        attempt = attempt_id(batch_id)
        for name in RAW_TABLES:
            df = tables.get(name)
            if df is None:
                df = self.spark.createDataFrame([], RAW_SCHEMAS[name])
            self.store.write(_ledger_table(name), df.select(*RAW_SCHEMAS[name].fieldNames()), attempt)
        self.store.publish(attempt, {BATCH_MARKER: None})
        return True

    def table(self, name: str, batches: list[str] | None = None) -> DataFrame:
        """All recorded rows of one raw table (or of the given batches)."""
        ids = self.batches() if batches is None else batches
        if not ids:
            return self.spark.createDataFrame([], RAW_SCHEMAS[name])
        paths = [self.store.version_path(_ledger_table(name), b) for b in ids]
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(*paths)

    def raw(self) -> dict[str, DataFrame]:
        ids = self.batches()
        return {name: self.table(name, ids) for name in RAW_TABLES}

    def unseen(self, marker: str) -> list[str]:
        """Recorded batches for which ``marker`` isn't published yet, oldest first."""
        seen = set(self.store.published_runs(marker))
        return [run for run in self.batches() if run not in seen]


def _ids(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.select(F.col(column).alias(name))


def _sharing(df: DataFrame, keys: Sequence[str], repeated: DataFrame | None, how: str = "left_semi") -> DataFrame:
    """Rows that may share ``keys`` with others, by the repeated hashes (None: all may); ``left_anti`` gives the rest."""
    if repeated is None:
        return df if how == "left_semi" else df.limit(0)
    return df.join(repeated, F.xxhash64(*[df[k] for k in keys]) == repeated["key_hash"], how)


class _Refresh:
    """The changes that unseen batches make to the marts."""

    def __init__(self, store: TableStore, ledger: RawLedger, batches: Sequence[str], as_of: date, ids_per_part: int):
        self.revision = Revision(store, new_run_id())
        self.models = Models(ledger.raw(), as_of)
        self.batch = Models({name: ledger.table(name, list(batches)) for name in RAW_TABLES}, as_of)
        self.arrived = {name for name, df in self.batch.raw.items() if not df.isEmpty()}
        self.ids_per_part = ids_per_part

    def _replace(self, mart: str, keys: DataFrame, rows: DataFrame, id_column: str) -> None:
        self.revision.replace_rows(mart, keys, rows, F.floor(F.col(id_column) / self.ids_per_part))

    def is_new(self, mart: str) -> bool:
        return not self.revision.parts(mart)

    def plain_dimension(self, mart: str) -> None:
        source, key = PLAIN_DIMENSIONS[mart]
        if source in self.arrived or self.is_new(mart):
            ids = self.batch.raw[source].select(key).distinct()
            self._replace(mart, ids, with_keys_of(self.models[mart], ids), key)

    def _repeated(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        """The hashes of ``keys`` that several rows share, or None if they are too many to be broadcast."""
        hashes = self.revision.keep(f"repeated_{name}", repeated_hashes(df.select(*keys), keys))
        return F.broadcast(hashes) if hashes.count() <= MOST_REPEATED else None

    def _restaged(
        self, source: str, key: str, reentry: Sequence[str], stage: Callable[[DataFrame, DataFrame | None], DataFrame],
        arrived: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Ids whose staged rows the arrived rows can change, and those ids' staged rows as they are now.

        Of rows that re-enter each other only the lowest id is staged, so a
        late row can displace a stored one. Only rows that may have such
        companions are shuffled.
        """
        raw = self.models.raw[source]
        repeated = self._repeated(source, raw, reentry)
        groups = _sharing(arrived, reentry, repeated).select(*reentry).distinct()
        alike = self.revision.keep(f"alike_{source}", with_keys_of(_sharing(raw, reentry, repeated), groups))
        rows = alike.unionByName(_sharing(arrived, reentry, repeated, "left_anti"))
        return (self.revision.keep(f"ids_{source}", rows.select(key).distinct()),
                self.revision.keep(f"staged_{source}", stage(rows, repeated)))

    def customers(self, all_again: bool) -> DataFrame:
        """Refresh the customer dimension; returns the ids that may have come or gone."""
        mart, keys = "dim_customers", mm.CUSTOMER_MATCH_KEYS
        arrived = (self.models if all_again else self.batch).raw["raw_customers"]
        if self.is_new(mart):
            self._replace(mart, arrived.select(*keys).limit(0), self.models[mart], "customer_id")
            return _ids(self.revision.read(mart), "customer_id", "customer_id")
        ids, staged = self._restaged("raw_customers", "customer_id", st.CUSTOMER_REENTRY_KEYS,
                                     lambda raw, repeated: st.stg_customers(raw, self.models.as_of, repeated), arrived)
        stored = self.revision.read(mart).withColumnRenamed("email", "email_cleaned").drop(
            "canonical_customer_id", "is_likely_duplicate")
        now = staged.select(*stored.columns)
        known = self.revision.keep("known_customers", with_keys_of(stored.select("customer_id"), ids))
        repeated = self._repeated("contacts", stored.select(*keys).unionByName(now.select(*keys)), keys)
        linked = self.revision.keep("linked_customers", _sharing(stored, keys, repeated))
        groups = with_keys_of(linked, known).select(*keys).unionByName(
            _sharing(now, keys, repeated).select(*keys)).distinct()
        members = with_keys_of(with_keys_of(linked, groups), known, "left_anti").unionByName(now)
        rows = self.revision.keep("customers_now", mm.dim_customers(members, repeated))
        self._replace(mart, known.unionByName(rows.select("customer_id")).distinct(), rows, "customer_id")
        return ids

    def vehicles(self) -> DataFrame:
        """Refresh the vehicle dimension; returns the ids that may have come or gone."""
        mart = "dim_vehicles"
        if self.is_new(mart):
            self._replace(mart, self.batch.raw["raw_vehicles"].select("vin").limit(0), self.models[mart], "vehicle_id")
            return _ids(self.revision.read(mart), "vehicle_id", "vehicle_id")
        ids, staged = self._restaged("raw_vehicles", "vehicle_id", st.VEHICLE_REENTRY_KEYS, st.stg_vehicles,
                                     self.batch.raw["raw_vehicles"])
        stored = self.revision.read(mart).drop("status").withColumnRenamed("recorded_status_raw", "status").select(
            *staged.columns)
        sold = self.batch["stg_sales_transactions"].where(F.col("sale_status") == mm.COMPLETED).select("vehicle_id")
        groups = self.revision.keep("groups_of_vehicles", with_keys_of(
            stored, ids.unionByName(sold).distinct()).select("vin").unionByName(staged.select("vin")).distinct())
        members = self.revision.keep("members_of_vehicles", with_keys_of(
            with_keys_of(stored, groups), ids, "left_anti").unionByName(staged))
        sales = with_keys_of(self.models["stg_sales_transactions"], members.select("vehicle_id").distinct())
        rows = self.revision.keep("vehicles_now", mm.dim_vehicles(members, sales))
        self._replace(mart, ids.unionByName(rows.select("vehicle_id")).distinct(), rows, "vehicle_id")
        return ids

    def _rollup(
        self, mart: str, fact: str, month_name: str, month: Column, others: Sequence[str], before: DataFrame | None,
        changed: DataFrame, roll_up: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Recompute the rollup for the groups that changed rows of its fact were in or are in now."""
        facts = self.revision.read(fact).withColumn(month_name, month)
        rows = changed if before is None else changed.unionByName(before)
        groups = self.revision.keep(f"groups_of_{mart}", rows.select(month.alias(month_name), *others).distinct())
        rows = self.revision.keep(f"rows_of_{mart}", roll_up(with_keys_of(facts, groups).drop(month_name)))
        self.revision.replace_rows(mart, groups, rows, F.year(month_name))

    def sales(self, customer_ids: DataFrame | None, vehicle_ids: DataFrame | None) -> None:
        """Refresh the sales fact and its rollup, given the customers and vehicles that may have come or gone."""
        mart, booking = "fct_sales_transactions", mm.SALE_BOOKING_KEYS
        staged = self.models["stg_sales_transactions"]
        touched = self.batch["stg_sales_transactions"].select(*booking)
        for column, ids in (("customer_id", customer_ids), ("vehicle_id", vehicle_ids), ("trade_in_vehicle_id", vehicle_ids)):
            if ids is not None and not self.is_new(mart):
                known = ids.where(F.col(ids.columns[0]).isNotNull()).toDF(column)
                touched = touched.unionByName(staged.join(known, column, "left_semi").select(*booking))
        # A sale without customer or vehicle is never part of the fact.
        bookings = self.revision.keep("bookings", touched.where(
            "customer_id is not null and vehicle_id is not null").distinct())
        before = None if self.is_new(mart) else self.revision.keep(
            "sales_before", with_keys_of(self.revision.read(mart), bookings))
        rows = self.revision.keep("sales_now", mm.fct_sales_transactions(
            with_keys_of(staged, bookings), self.revision.read("dim_customers"), self.revision.read("dim_vehicles")))
        self._replace(mart, bookings, rows, "transaction_id")
        self._rollup("mart_sales_performance", mart, "sale_month", fx.month_start("sale_date"),
                     ["dealership_id", "salesperson_id"], before, rows, mm.mart_sales_performance)

    def service(self, technicians: DataFrame, parts: DataFrame, order_fact_only: bool = False) -> None:
        """Refresh the service facts and their rollup for the orders that the batches can change."""
        key, orders, lines = "service_order_id", self.models["stg_service_orders"], self.models["stg_service_line_items"]
        touched = self.batch["stg_service_orders"].select(key).unionByName(self.batch["stg_service_line_items"].select(key))
        if not self.is_new("fct_service_orders"):
            if "raw_technicians" in self.arrived:
                new = self.batch["stg_technicians"].select("technician_id")
                touched = touched.unionByName(orders.join(new, "technician_id", "left_semi").select(key))
            if "raw_parts" in self.arrived:
                new = self.batch["stg_parts"].select("part_id")
                touched = touched.unionByName(lines.join(new, "part_id", "left_semi").select(key))
        touched = self.revision.keep("orders", touched.distinct())
        scoped = Models({}, self.models.as_of, {
            "stg_service_orders": self.revision.keep("staged_orders", with_keys_of(orders, touched)),
            "stg_service_line_items": self.revision.keep("staged_lines", with_keys_of(lines, touched)),
            "dim_technicians": technicians, "dim_parts": parts,
        })
        mart = "fct_service_orders"
        before = None if self.is_new(mart) else self.revision.keep(
            "orders_before", with_keys_of(self.revision.read(mart), touched))
        rows = self.revision.keep("orders_now", scoped[mart])
        self._replace(mart, touched, rows, key)
        if not order_fact_only:
            lines_now = self.revision.keep("lines_now", scoped["fct_service_line_items"])
            self._replace("fct_service_line_items", touched, lines_now, key)
            self._rollup("mart_service_revenue", mart, "service_month", fx.month_start_timestamp("started_at"),
                         ["dealership_id"], before, rows, mm.mart_service_revenue)


def upsert_service_orders(
    spark: SparkSession, store: TableStore, ledger: RawLedger, batch_id: str, batch: Mapping[str, DataFrame],
    as_of: date, ids_per_part: int = IDS_PER_PART,
) -> DataFrame:
    """Bring the stored order fact, and nothing else, up to date after one batch of raw orders and lines.

    Use either this or ``refresh_marts`` on a store, not both.
    """
    ledger.append(batch_id, batch)
    batches = ledger.unseen(ORDERS_UPSERTED)
    if batches:
        refresh = _Refresh(store, ledger, batches, as_of, ids_per_part)
        refresh.service(refresh.models["dim_technicians"], refresh.models["dim_parts"], order_fact_only=True)
        refresh.revision.publish([(ORDERS_UPSERTED, run) for run in batches])
    return store.read("fct_service_orders")


def _last_as_of(store: TableStore) -> str | None:
    """The as-of date of the last refresh."""
    return store.publications().where(F.col("table_name").startswith(AS_OF)).agg(
        F.max_by("table_name", "published_at")).first()[0]


def refresh_marts(
    spark: SparkSession, store: TableStore, ledger: RawLedger, batch_id: str, batch: Mapping[str, DataFrame],
    as_of: date, ids_per_part: int = IDS_PER_PART,
) -> dict[str, DataFrame]:
    """Bring all eleven marts up to date after one batch; returns the stored marts.

    Batches that were recorded before, but not refreshed because a run
    stopped, are taken up too. ``ids_per_part`` sets how finely the marts are
    divided and must stay the same for a store. A new as-of date judges the
    birth dates of all customers again.
    """
    ledger.append(batch_id, batch)
    batches = ledger.unseen(REFRESHED)
    if batches:
        refresh = _Refresh(store, ledger, batches, as_of, ids_per_part)
        arrived, read = refresh.arrived, refresh.revision.read
        date_moved = _last_as_of(store) != f"{AS_OF}{as_of}"
        first = refresh.is_new("fct_service_orders")
        sales_arrived = first or arrived & {"raw_vehicles", "raw_sales_transactions"}
        # Marts of one layer don't depend on each other and are refreshed at the same time.
        with ThreadPoolExecutor(max_workers=MARTS_AT_ONCE) as pool:
            vehicles = pool.submit(refresh.vehicles) if sales_arrived else None
            customers = pool.submit(refresh.customers, date_moved) if date_moved or "raw_customers" in arrived else None
            list(pool.map(refresh.plain_dimension, PLAIN_DIMENSIONS))
            customer_ids, vehicle_ids = (ids and ids.result() for ids in (customers, vehicles))
            facts = []
            if sales_arrived or "raw_customers" in arrived:
                facts.append(pool.submit(refresh.sales, customer_ids, vehicle_ids))
            if first or arrived & {"raw_service_orders", "raw_service_line_items", "raw_technicians", "raw_parts"}:
                facts.append(pool.submit(refresh.service, read("dim_technicians"), read("dim_parts")))
            for fact in facts:
                fact.result()
        refresh.revision.publish([(REFRESHED, run) for run in batches] + [(f"{AS_OF}{as_of}", refresh.revision.run_id)])
    return {name: store.read(name) for name in MARTS}
