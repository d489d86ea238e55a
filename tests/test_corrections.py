"""Rows written by hand for rules that are easy to get wrong; all values are made up."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions.cleaning import parse_date
from forecourt.functions.money import exact_mean
from forecourt.operators.graph import connected_components, link_components
from forecourt.plans.analytics import customer_churn_risk, dealership_monthly_kpis, payment_aging
from forecourt.sources import TableStore, new_run_id
from forecourt.sources.raw import SchemaMismatch, read_raw_parquet


def test_mean_is_rounded_once(spark):
    rows = [("10000.00", 2_000_001, 0.0), ("10000.00", 2_000_000, 0.01), ("-0.05", 2, -0.03), ("0.05", 2, 0.03),
            ("9999999999999.99", 1, 9999999999999.99), ("1.00", 3, 0.33), (None, 3, None)]
    frame = spark.createDataFrame([(t and Decimal(t), n, w) for t, n, w in rows], "t decimal(28,2), n long, w double")
    for r in frame.select("w", exact_mean(F.col("t"), F.col("n")).alias("mean")).collect():
        assert r["mean"] == r["w"]


def test_dates_have_one_or_two_digits_for_month_and_day(spark):
    texts = {"3/5/1990": date(1990, 3, 5), "03/05/1990": date(1990, 3, 5), "003/05/1990": None, "3/005/1990": None,
             "1990-3-5": date(1990, 3, 5), "1990-003-05": None, " 1990-03-05 ": date(1990, 3, 5), "02/30/1990": None,
             "3/5/90": None, "": None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["d"] for r in frame.select("t", parse_date("t").alias("d")).collect()} == texts


def test_scorecard_has_one_row_without_a_month(spark):
    sales = spark.createDataFrame([(None, 1, 7, 2, 10.0)],
                                  "sale_month date, dealership_id long, salesperson_id long, vehicles_sold long, total_revenue double")
    service = spark.createDataFrame([(None, 1, 3, 5.0)],
                                    "service_month date, dealership_id long, service_orders_count long, total_service_revenue double")
    assert [tuple(r) for r in dealership_monthly_kpis(sales, service).collect()] == [(None, 1, 2, 10.0, 3, 5.0)]


def test_a_payment_delivered_twice_counts_once(spark):
    payments = spark.createDataFrame(
        [(1, "sale", 5, date(2024, 1, 3), 50.0, "card")] * 2 + [(2, "sale", 6, date(2024, 1, 4), 100.0, "card")],
        "payment_id long, reference_type string, reference_id long, payment_date date, amount double, method string")
    sales = spark.createDataFrame([(5, date(2024, 1, 1), 100.0, "completed"), (6, date(2024, 1, 1), 100.0, "completed")],
                                  "transaction_id long, sale_date date, sale_price double, sale_status string")
    orders = spark.createDataFrame([], "service_order_id long, completed_at timestamp_ntz, total_amount double, status string")
    out = {r["reference_id"]: (r["total_paid"], r["status"]) for r in payment_aging(payments, sales, orders).collect()}
    assert out == {5: (50.0, "open"), 6: (100.0, "paid")}


def test_churn_risk_ignores_what_is_yet_to_come(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    orders = spark.createDataFrame(
        [(1, 1, 9, datetime(2022, 5, 1)), (2, 1, 8, datetime(2025, 2, 1)), (3, 2, 9, datetime(2024, 5, 1))],
        "service_order_id long, customer_id long, dealership_id long, started_at timestamp_ntz")
    sales = spark.createDataFrame([(1, date(2025, 1, 1), "completed")], "customer_id long, sale_date date, sale_status string")
    out = customer_churn_risk(customers, sales, orders, date(2024, 6, 1)).collect()
    assert [tuple(r) for r in out] == [(1, 9, 1, date(2022, 5, 1), None)]


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([((i * 7919) % 1000, ((i + 1) * 7919) % 1000) for i in range(999)], "a long, b long")
    found = link_components(chain, "a", "b").collect()
    assert len(found) == 1000 and {r["component"] for r in found} == {0}
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    shared = spark.createDataFrame([(2, "x"), (3, "x"), (3, "y"), (4, "y")], "id long, value string")
    assert dict(map(tuple, connected_components(nodes, "id", shared, "value").collect())) == {1: 1, 2: 2, 3: 2, 4: 2}


def test_every_file_of_a_source_is_checked(spark, scratch_dir):
    declared = spark.createDataFrame([], "id long, name string").schema
    path = f"{scratch_dir}/source"
    spark.range(3).selectExpr("id", "'a' as name").write.parquet(path)
    assert read_raw_parquet(spark, path, declared).count() == 3
    spark.range(2).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_raw_parquet(spark, path, declared)


def test_merge_never_takes_a_read_error_for_an_empty_table(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    store.merge("t", spark.range(5).selectExpr("id", "id as v"), ["id"], new_run_id())
    broken = TableStore(spark, "nosuchscheme://store")
    with pytest.raises(Exception):
        broken.exists("t")
    with pytest.raises(Exception):
        broken.merge("t", spark.range(1).selectExpr("id", "id as v"), ["id"], new_run_id())
    assert store.read("t").count() == 5
    assert not TableStore(spark, f"{scratch_dir}/new").exists("t")
