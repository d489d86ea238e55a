from datetime import date, datetime

from forecourt.plans import rules
from forecourt.plans.build import build_models
from forecourt.quality import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    run_checks,
)
from scenario import customers_and_sales, service_chain

AS_OF = date(2026, 1, 1)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_service_chain(spark):
    m = build_models(service_chain(spark), AS_OF)
    assert rows(m["int_service_order_totals"], "service_order_id", "calculated_total", "total_variance",
                "totals_reconcile") == [(1, 75.0, 0.0, True), (2, 0.0, 40.0, False), (3, 10.0, 0.0, True)]
    assert rows(m["fct_service_orders"], "service_order_id", "total_amount", "recorded_total_amount_raw") == [
        (1, 100.0, 75.0), (2, 0.0, 40.0)]
    assert rows(m["fct_service_line_items"], "line_item_id", "line_total", "is_valid_line", "part_id") == [
        (11, 100.0, True, 7), (12, -30.0, False, None)]
    rev = m["mart_service_revenue"].collect()
    assert [(r.service_month, r.dealership_id, r.service_orders_count, r.total_service_revenue, r.avg_order_value)
            for r in rev] == [(datetime(2024, 3, 1), 1, 2, 100.0, 50.0)]
    assert rows(rules.line_total_drift(m["stg_service_line_items"]), "line_item_id") == [(11,)]
    assert rules.unreconciled_order_totals(m["fct_service_orders"], m["fct_service_line_items"]).count() == 0
    assert rules.completed_before_started(m["fct_service_orders"]).count() == 0


def test_overpayment_margin(spark):
    for paid, flagged in [(150.0, False), (150.01, True)]:
        pays = [(1, "service", 1, "2024-03-05", paid - 50.0, "card"), (2, "service", 1, "2024-03-06", 50.0, "card"),
                (3, "service", 3, "2024-03-06", 999.0, "card")]
        m = build_models(service_chain(spark, pays), AS_OF)
        got = rules.overpaid_references(m["stg_payments"], m["fct_sales_transactions"], m["fct_service_orders"])
        assert rows(got, "reference_id") == ([(1,)] if flagged else [])


def test_customers_and_sales(spark):
    m = build_models(customers_and_sales(spark), AS_OF)
    assert rows(m["stg_customers"], "customer_id") == [(1,), (3,)]
    assert rows(m["int_customer_dedup"], "customer_id", "canonical_customer_id", "is_likely_duplicate") == [
        (1, 1, True), (3, 1, True)]
    assert rows(m["fct_sales_transactions"], "transaction_id", "trade_in_vehicle_id", "financing_type") == [
        (101, None, "cash")]
    assert rows(m["int_vehicle_sale_status"], "vehicle_id", "actual_sale_status", "status_matches") == [
        (10, "sold", False), (11, "sold", False)]
    perf = m["mart_sales_performance"].collect()
    assert [(r.sale_month, r.vehicles_sold, r.total_revenue, r.avg_sale_price) for r in perf] == [
        (date(2024, 3, 1), 1, 900.0, 900.0)]
    v = {r.vehicle_id: r for r in m["dim_vehicles"].collect()}
    assert v[10].mileage == 45231 and v[11].title_status == "clean" and v[10].recorded_status_raw == "in_stock"


def test_generic_checks_count_failures(spark):
    df = spark.createDataFrame([(x,) for x in ["a", "a", "b", "b", "b", None, None]], "v string")
    parent = spark.createDataFrame([("a",)], "v string")
    report = run_checks([
        check_unique(df, "v", "t"),
        check_not_null(df, "v", "t"),
        check_accepted_values(df, "v", ["a"], "t"),
        check_relationships(df, "v", parent, "v", "t", "p"),
    ])
    got = {r.check_name.split("_t_")[0]: (r.failures, r.status) for r in report.collect()}
    assert got == {"unique": (2, "error"), "not_null": (2, "error"), "accepted_values": (1, "error"),
                   "relationships": (3, "error")}


def test_error_rules_fail_on_planted_defects(spark):
    sales = spark.createDataFrame(
        [(1, 10, date(2024, 1, 1), "completed"), (2, 10, date(2024, 2, 1), "completed"),
         (3, 99, date(2024, 2, 1), "completed"), (4, None, date(2024, 2, 1), "pending")],
        "transaction_id long, vehicle_id long, sale_date date, sale_status string")
    vehicles = spark.createDataFrame([(10, date(2024, 1, 15))], "vehicle_id long, acquisition_date date")
    assert rows(rules.orphaned_sale_vehicles(sales, vehicles), "transaction_id") == [(3,), (4,)]
    assert rows(rules.sales_before_acquisition(sales, vehicles), "transaction_id") == [(1,)]
    assert rows(rules.vehicles_sold_twice(sales), "vehicle_id", "completed_sale_count") == [(10, 2)]
    orders = spark.createDataFrame(
        [(1, datetime(2024, 1, 2), datetime(2024, 1, 1), 10.0), (2, datetime(2024, 1, 1), None, 20.0)],
        "service_order_id long, started_at timestamp_ntz, completed_at timestamp_ntz, total_amount double")
    lines = spark.createDataFrame([(1, 10.01, True), (2, 19.0, True), (2, 5.0, False)],
                                  "service_order_id long, line_total double, is_valid_line boolean")
    assert rows(rules.completed_before_started(orders), "service_order_id") == [(1,)]
    assert rows(rules.unreconciled_order_totals(orders, lines), "service_order_id") == [(2,)]


def test_one_cent_reconciles_exactly(spark):
    orders = spark.createDataFrame([(1, 100.01), (2, 10.01)], "service_order_id long, total_amount double")
    lines = spark.createDataFrame([(1, 100.0, True), (2, 10.0, True)],
                                  "service_order_id long, line_total double, is_valid_line boolean")
    assert rules.unreconciled_order_totals(orders, lines).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from forecourt.sources import load_sources

    raw = load_sources(spark, f"{data_dir}/sf0.001")
    base = build_models(raw, AS_OF)
    spread = build_models({k: v.repartition(7) for k, v in raw.items()}, AS_OF)
    for name in ["fct_sales_transactions", "fct_service_orders", "dim_customers", "mart_sales_performance"]:
        assert sorted(map(tuple, base[name].collect())) == sorted(map(tuple, spread[name].collect())), name


def test_plans_have_no_python_udf_or_cartesian_product(spark, data_dir):
    from forecourt.sources import load_sources

    m = build_models(load_sources(spark, f"{data_dir}/sf0.001"), AS_OF)
    for name in ["fct_service_orders", "fct_sales_transactions", "dim_customers", "dim_vehicles"]:
        m[name].createOrReplaceTempView("plan_under_test")
        plan = spark.sql("explain select * from plan_under_test").collect()[0][0]
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
