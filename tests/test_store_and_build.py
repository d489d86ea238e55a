from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.plans import build
from forecourt.plans.build import MARTS, build_marts, full_build
from forecourt.sources import SchemaMismatch, TableStore, load_sources
from scenario import raw_tables

AS_OF = date(2026, 1, 1)


def clean_dataset(spark):
    """One consistent record per table; made up for the test, with no error-level defect."""
    return raw_tables(
        spark,
        raw_dealerships=[(1, "North Lot", "1 Main St", "Springfield", "IL", "62701", "555-010-0001", "Central")],
        raw_salespeople=[(5, 1, "Sam", "Seller", "sam@example.test", "555-010-0005", "2019-05-01")],
        raw_technicians=[(1, 1, "Tess", "Tech", "master", "2020-01-01")],
        raw_customers=[(1, "Ana", "Lopez", "ana@example.test", "555-010-2000", "1 Elm St", "Springfield", "IL",
                        "62701", "03/05/1990", "2022-01-01 00:00:00")],
        raw_leads=[(1, "1", "web", None, "2024-02-01 10:00:00", True)],
        raw_vehicles=[(10, "VIN00000000000010", "Toyota", "Corolla", 2020, "LE", "Blue", "45231", "used",
                       "2024-01-01", 1000.0, 800.0, "sold", "clean", 1)],
        raw_sales_transactions=[(100, 10, 1, 5, 1, "2024-03-10", 900.0, None, "cash", "completed")],
        raw_parts=[(7, "OIL-0007", "Oil Filter", "filters", 4.0, 9.0, 10, 1)],
        raw_service_orders=[(1, "10", 1, 1, 1, "2024-03-01 09:00:00", "2024-03-01 17:00:00", 1000, "completed",
                             18.0)],
        raw_service_line_items=[(11, 1, "7", "part", "filter", 2, 9.0, 18.0)],
        raw_payments=[(1, "service", 1, "2024-03-01", 18.0, "card"), (2, "sale", 100, "2024-03-10", 900.0, "cash")],
    )


def test_build_marts_publishes_every_mart(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/marts")
    run_id, stored, counts = build_marts(spark, clean_dataset(spark), store, AS_OF)
    assert sorted(r.table_name for r in counts.collect()) == sorted(MARTS)
    for name in MARTS:
        assert store.current_run(name) == run_id
    assert store.read("fct_service_orders").first().total_amount == 18.0
    assert spark.sql("select count(*) from stg_customers").first()[0] == 1


def test_full_build_publishes_clean_data(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/marts")
    published, report = full_build(spark, clean_dataset(spark), store, AS_OF)
    statuses = {r.check_name: r.status for r in report.collect()}
    assert len(statuses) == 88
    assert published, [k for k, v in statuses.items() if v == "error"]
    assert store.current_run("dim_customers") is not None


def test_error_blocks_publishing_and_keeps_previous_version(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/marts")
    first, _, _ = build_marts(spark, clean_dataset(spark), store, AS_OF)
    bad = clean_dataset(spark)
    # a second copy of the sale under the same id breaks the sales fact key (error level)
    bad["raw_sales_transactions"] = bad["raw_sales_transactions"].unionByName(
        bad["raw_sales_transactions"].withColumn("sale_date", F.lit("2024-03-11")))
    published, report = full_build(spark, bad, store, AS_OF)
    assert not published
    assert any(r.status == "error" for r in report.collect())
    assert store.current_run("fct_sales_transactions") == first


def test_failed_write_leaves_no_partial_mart(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/marts")
    first, _, _ = build_marts(spark, clean_dataset(spark), store, AS_OF)
    broken = clean_dataset(spark)
    # a start time that is not a timestamp makes the strict conversion fail mid-build
    broken["raw_service_orders"] = broken["raw_service_orders"].withColumn("started_at", F.lit("not a time"))
    with pytest.raises(Exception):
        build_marts(spark, broken, store, AS_OF)
    for name in MARTS:
        assert store.current_run(name) == first
    assert store.read("fct_service_orders").count() == 1


def test_missing_or_mistyped_column_fails_the_load(spark, scratch_dir, data_dir):
    src = spark.read.parquet(f"{data_dir}/sf0.001/raw_parts.parquet")
    src.drop("unit_cost").write.parquet(f"{scratch_dir}/missing/raw_parts.parquet")
    src.withColumn("quantity_on_hand", F.col("quantity_on_hand").cast("string")).write.parquet(
        f"{scratch_dir}/mistyped/raw_parts.parquet")
    with pytest.raises(SchemaMismatch, match="missing column unit_cost"):
        load_sources(spark, f"{scratch_dir}/missing", tables=["raw_parts"])
    with pytest.raises(SchemaMismatch, match="quantity_on_hand"):
        load_sources(spark, f"{scratch_dir}/mistyped", tables=["raw_parts"])


def test_csv_round_trip(spark, scratch_dir, data_dir):
    from forecourt.sources import RAW_SCHEMAS, read_raw_csv

    src = load_sources(spark, f"{data_dir}/sf0.001", tables=["raw_customers"])["raw_customers"]
    (src.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch_dir}/csv/raw_customers"))
    back = read_raw_csv(spark, f"{scratch_dir}/csv/raw_customers", RAW_SCHEMAS["raw_customers"])
    norm = lambda df: sorted(tuple("" if v is None else v for v in r) for r in df.collect())
    assert norm(back) == norm(src)


def test_models_from_csv_sources_equal_parquet(spark, scratch_dir, data_dir):
    from forecourt.plans.build import build_models
    from forecourt.sources import RAW_TABLES

    parquet = load_sources(spark, f"{data_dir}/sf0.001")
    for name in RAW_TABLES:
        (parquet[name].write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(f"{scratch_dir}/csv/{name}.csv"))
    csv = load_sources(spark, f"{scratch_dir}/csv", fmt="csv")
    for name in ["fct_service_orders", "mart_sales_performance"]:
        a = build_models(parquet, AS_OF)[name].collect()
        b = build_models(csv, AS_OF)[name].collect()
        assert sorted(map(tuple, a)) == sorted(map(tuple, b)), name


def test_concurrent_publications_all_land(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    store = TableStore(spark, f"{scratch_dir}/marts")
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda i: store.publish(f"run{i}", {"t": i}), range(8)))
    assert sorted(store.published_runs("t")) == sorted(f"run{i}" for i in range(8))


def test_incremental_refresh_with_partial_batches_equals_full_build(spark, scratch_dir):
    from forecourt.plans.build import build_models
    from forecourt.plans.incremental import RawLedger, refresh_marts
    from forecourt.sources import RAW_SCHEMAS

    first = clean_dataset(spark)
    # made up for the test: a late line for the existing order, then a batch holding only a payment
    late_line = {"raw_service_line_items": spark.createDataFrame(
        [(12, 1, None, "labor", "extra work", 1, 30.0, 30.0)], RAW_SCHEMAS["raw_service_line_items"])}
    payment_only = {"raw_payments": spark.createDataFrame(
        [(3, "service", 1, "2024-03-02", 30.0, "card")], RAW_SCHEMAS["raw_payments"])}
    store = TableStore(spark, f"{scratch_dir}/incremental")
    ledger = RawLedger(store)
    for i, batch in enumerate([first, late_line, payment_only]):
        refresh_marts(spark, store, ledger, f"b{i}", batch, AS_OF)
    refresh_marts(spark, store, ledger, "b1", late_line, AS_OF)
    union = {name: first[name].unionByName(late_line.get(name, first[name].limit(0)))
             .unionByName(payment_only.get(name, first[name].limit(0))) for name in first}
    full = build_models(union, AS_OF)
    for name in MARTS:
        got = sorted(map(tuple, store.read(name).select(*full[name].columns).collect()))
        assert got == sorted(map(tuple, full[name].collect())), name
    assert store.read("fct_service_orders").first().total_amount == 48.0


@pytest.mark.parametrize("most", [0, build.MOST_REPEATED])
def test_stored_dimensions_equal_the_models_however_many_keys_repeat(spark, data_dir, scratch_dir, monkeypatch, most):
    monkeypatch.setattr(build, "MOST_REPEATED", most)
    raw = load_sources(spark, f"{data_dir}/sf0.001")
    # Every third customer and vehicle comes again under a new id (made up for the test).
    again = {t: raw[t].unionByName(raw[t].where(F.col(c) % 3 == 0).withColumn(c, F.col(c) + 900_000_000))
             for t, c in (("raw_customers", "customer_id"), ("raw_vehicles", "vehicle_id"))}
    lazy = build.build_models(raw | again, AS_OF)
    _, stored = build.write_marts(raw | again, TableStore(spark, scratch_dir), AS_OF, "r1")
    for name in ("dim_customers", "dim_vehicles"):
        assert stored[name].count() == lazy[name].count()
        assert stored[name].exceptAll(lazy[name]).isEmpty()
