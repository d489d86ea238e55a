"""Lead follow-up, revenue bridge and column profiles on rows written by hand; all values are made up."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt import jobs
from forecourt.plans.followup import lead_revenue_attribution, salesperson_lead_followup
from forecourt.plans.profile import profile_tables

LEADS = "lead_id long, customer_id long, source_channel string, campaign_name string, created_at timestamp_ntz, converted_flag boolean"
SALES = "transaction_id long, customer_id long, salesperson_id long, sale_date date, sale_price double, sale_status string"


def test_a_sale_is_credited_to_the_latest_lead_before_it(spark):
    leads = spark.createDataFrame([
        (1, 1, "web", "spring", datetime(2024, 1, 5, 9), True), (2, 1, "phone", None, datetime(2024, 1, 10, 23), None),
        (2, 1, "phone", None, datetime(2024, 1, 10, 23), None), (3, 1, "web", "late", datetime(2024, 1, 11), True),
        (4, 2, "walk-in", "x", datetime(2024, 1, 3), False), (5, 2, "web", "x", datetime(2024, 1, 3), False),
        (6, None, "web", "x", datetime(2024, 1, 1), True), (7, 3, "web", "x", None, True)], LEADS)
    sales = spark.createDataFrame([
        (1, 1, 1, date(2024, 1, 10), 10.1, "completed"), (2, 1, 1, date(2024, 1, 6), 5.0, "completed"),
        (3, 2, 1, date(2024, 1, 3), 7.0, "completed"), (4, 2, 1, date(2024, 1, 1), 1.0, "completed"),
        (5, 3, 1, date(2024, 1, 20), 2.0, "completed"), (6, 1, 1, None, 3.0, "completed"),
        (7, 1, 1, date(2024, 1, 9), 99.0, "cancelled")], SALES)
    month = date(2024, 1, 1)
    assert sorted(map(tuple, lead_revenue_attribution(leads, sales).collect()), key=str) == sorted([
        (month, True, "phone", None, 1, 10.1), (month, True, "web", "spring", 1, 5.0), (month, True, "web", "x", 1, 7.0),
        (month, False, None, None, 2, 3.0), (None, False, None, None, 1, 3.0)], key=str)


def test_follow_up_counts_leads_of_the_dealership(spark):
    leads = spark.createDataFrame([
        (1, 1, "web", None, datetime(2024, 1, 5), True), (1, 1, "web", None, datetime(2024, 1, 5), True),
        (2, 1, "web", None, datetime(2024, 1, 31, 22), True), (3, 2, "web", None, datetime(2024, 1, 9), True),
        (4, 2, "web", None, datetime(2024, 1, 9), False), (5, 9, "web", None, datetime(2024, 1, 9), True)], LEADS)
    staff = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "salesperson_id long, dealership_id long")
    sales = spark.createDataFrame([
        (1, 1, 10, date(2024, 3, 5), 1.0, "completed"), (2, 1, 10, date(2024, 3, 5), 1.0, "completed"),
        (3, 1, 12, date(2023, 1, 1), 1.0, "completed")], SALES)
    orders = spark.createDataFrame([(1, 2, 1), (2, 2, None)], "service_order_id long, customer_id long, dealership_id long")
    out = sorted(map(tuple, salesperson_lead_followup(leads, staff, sales, orders).collect()))
    month = date(2024, 1, 1)
    assert out == [(10, month, 3, 2, 2 / 3), (11, month, 3, 0, 0.0), (12, month, 2, 0, 0.0)]


def test_profile_of_odd_values(spark):
    frame = spark.createDataFrame([("a", 0.0, 1), ("a ", -0.0, 1), ("  ", None, None), (None, 2.5, 1), ("", 2.5, 7)],
                                  "t string, d double, n int")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in profile_tables({"x": frame, "none": frame.limit(0)}).collect()}
    assert rows["x", "t"] == ("string", 5, 1, 2, 4, 1)
    assert rows["x", "d"] == ("double", 5, 1, 0, 2, 2) and rows["x", "n"] == ("int", 5, 1, 0, 2, 3)
    assert rows["none", "n"] == ("int", 0, 0, 0, 0, 0)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_bridge_adds_up_to_the_marts(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    rows = jobs.revenue_bridge(spark, root).collect()
    keys = [(r["revenue_type"], r["month"], r["dealership_id"], r["step"]) for r in rows]
    assert len(set(keys)) == len(keys)
    total = {}
    for r in rows:
        place = total.setdefault((r["revenue_type"], r["month"], r["dealership_id"]), [0, 0])
        place[r["step"] == "published"] += round(100 * r["amount"])
    assert all(steps == published for steps, published in total.values())
    marts = {"sales": ("mart_sales_performance", "total_revenue"), "service": ("mart_service_revenue", "total_service_revenue")}
    for kind, (mart, column) in marts.items():
        revenue = getattr(jobs, mart)(spark, root).agg(F.sum(F.col(column).cast("decimal(20,2)"))).first()[0]
        assert sum(p for (k, *_), (_, p) in total.items() if k == kind) == int(100 * revenue)
