"""Marts kept up to date batch by batch equal a full build, and leave untouched parts alone."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.plans.build import MARTS, build_models
from forecourt.plans.incremental import RawLedger, refresh_marts
from forecourt.sources import RAW_SCHEMAS, RAW_TABLES, TableStore, load_sources
from compare import diff

AS_OF = date(2026, 1, 1)


def assert_equal_to_full_build(store, raw, as_of=AS_OF):
    full = build_models(raw, as_of)
    for name in MARTS:
        columns = full[name].columns
        problem = diff(store.read(name).select(*columns).collect(), full[name].collect())
        assert not problem, f"{name}: {problem}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_in_any_order_equal_a_full_build(spark, scratch_dir, data_dir, folder):
    raw = load_sources(spark, f"{data_dir}/{folder}")
    store = TableStore(spark, scratch_dir)
    for i in range(2):
        batch = {t: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == i) for t, df in raw.items()}
        # a first as-of date that makes other birth dates plausible
        refresh_marts(spark, store, RawLedger(store), f"b{i}", batch, AS_OF if i else date(2015, 1, 1), ids_per_part=500)
    assert_equal_to_full_build(store, raw)


def test_one_late_row_leaves_other_parts_unwritten(spark, scratch_dir, data_dir):
    raw = load_sources(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, scratch_dir)
    ledger = RawLedger(store)
    refresh_marts(spark, store, ledger, "all", raw, AS_OF, ids_per_part=100)
    before = {name: store.current_parts(name) for name in MARTS}
    order = store.read("fct_service_orders").where("status = 'completed'").orderBy("service_order_id").first()
    # made up for the test: one more hour of work on an order of long ago
    late = {"raw_service_line_items": spark.createDataFrame(
        [(1, order["service_order_id"], None, "labor", "late entry", 1, 30.0, 30.0)], RAW_SCHEMAS["raw_service_line_items"])}
    # recorded, but the run stops before the refresh: the next one takes it up
    ledger.append("late", late)
    refresh_marts(spark, store, ledger, "nothing", {}, AS_OF, ids_per_part=100)
    changed = {name: sum(before[name].get(p) != run for p, run in store.current_parts(name).items()) for name in MARTS}
    assert {name for name, n in changed.items() if n} == {
        "fct_service_orders", "fct_service_line_items", "mart_service_revenue"}
    assert max(changed.values()) == 1 and len(before["fct_service_orders"]) > 3
    now = {t: ledger.table(t) for t in RAW_TABLES}
    assert_equal_to_full_build(store, now)
