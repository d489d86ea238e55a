from collections import Counter
from datetime import date

from forecourt import jobs
from forecourt.plans import build
from forecourt.plans.suite import run_dealership_suite
from forecourt.sources import TableStore, load_sources


def test_suite_report_and_failure_rows_agree(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = jobs.run_quality_suite(spark, root).collect()
    assert len(report) == 88
    assert Counter(r.severity for r in report) == {"error": 67, "warn": 21}
    assert all(r.status == ("pass" if r.failures == 0 else r.severity) for r in report)
    stored = Counter(r.check_name for r in jobs.check_failure_rows(spark, root).select("check_name").collect())
    assert {r.check_name: r.failures for r in report if r.failures} == dict(stored)


def test_audit_has_every_section(spark, data_dir):
    got = {(r.section, r.stage) for r in jobs.data_quality_audit(spark, f"{data_dir}/sf0.001").collect()}
    assert {("phone", "before"), ("phone", "after"), ("state", "before"), ("state", "after"),
            ("duplicate_vin", "before"), ("order_total_variance", "before")} <= got


def test_audit_reads_stored_marts_instead_of_joining_all_their_sources_at_once(spark, data_dir):
    plan = jobs.data_quality_audit(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # One join per variance preview: orders with the sums of their lines.
    assert plan.count("Join ") == 2 and "Window" not in plan


def test_full_build_on_delivered_tables_is_blocked(spark, data_dir, scratch_dir):
    report = jobs.full_build(spark, f"{data_dir}/sf0.001", warehouse=f"{scratch_dir}/marts").collect()
    assert len(report) == 88
    assert {r.published for r in report} == {False}
    assert any(r.status == "error" for r in report)
    assert TableStore(spark, f"{scratch_dir}/marts").current_run("fct_service_orders") is None


def test_checks_on_stored_columns_equal_checks_on_whole_models(spark, scratch_dir, data_dir):
    raw, store = load_sources(spark, f"{data_dir}/odd"), TableStore(spark, scratch_dir)
    stored = build.store_checked_models(raw, store, date(2026, 1, 1), "run")
    assert "description" not in stored["stg_service_line_items"].columns
    reports = [sorted(map(tuple, run_dealership_suite(m).collect()))
               for m in (stored, build.materialize_models(raw, store, date(2026, 1, 1), "whole"))]
    assert reports[0] == reports[1] and len(reports[0]) == 88
