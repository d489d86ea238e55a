"""Results stay exact when one key carries about a third of the rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from forecourt import jobs
from forecourt.plans.reference_sql import reference_sql
from forecourt.sources import RAW_TABLES, load_sources

SKEWED_QUERIES = [
    "dim_customers", "int_customer_dedup", "stg_customers", "fct_sales_transactions",
    "fct_service_line_items", "fct_service_orders", "part_usage_summary", "odometer_rollbacks",
    "customer_identity_clusters", "payment_reconciliation", "technician_rework_rate", "reject_report",
    "parts_reorder_report", "customer_churn_risk", "payment_aging", "vehicle_gross_margin",
]


@pytest.fixture(scope="module")
def skewed_root(spark, data_dir):
    """The small tables with hot keys planted on every third row (made up for the test)."""
    root = tempfile.mkdtemp(prefix="forecourt-skew-")
    raw = load_sources(spark, f"{data_dir}/sf0.001")
    third = lambda id_col: F.pmod(F.col(id_col), F.lit(3)) == 0
    changed = {
        "raw_service_line_items": raw["raw_service_line_items"].withColumn(
            "part_id", F.when(third("line_item_id"), F.lit("70000007")).otherwise(F.col("part_id"))),
        "raw_service_orders": raw["raw_service_orders"].withColumn(
            "vehicle_id", F.when(third("service_order_id"), F.lit("50000001")).otherwise(F.col("vehicle_id"))),
        "raw_customers": raw["raw_customers"].select(
            "customer_id", "first_name", "last_name", "email",
            *[F.when(third("customer_id"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
              for c in ["phone", "address", "city"]],
            "state",
            F.when(third("customer_id"), F.lit(None).cast("string")).otherwise(F.col("zip")).alias("zip"),
            "date_of_birth", "created_at"),
        "raw_sales_transactions": raw["raw_sales_transactions"].withColumn(
            "trade_in_vehicle_id", F.when(third("transaction_id"), F.lit(None)).otherwise(F.col("trade_in_vehicle_id"))),
    }
    for name in RAW_TABLES:
        changed.get(name, raw[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", SKEWED_QUERIES)
def test_skewed_keys_keep_results_exact(spark, skewed_root, name):
    df = getattr(jobs, name)(spark, skewed_root)
    cols, ref = duckdb_rows(reference_sql(name), skewed_root, spark)
    problem = diff([tuple(r) for r in df.select(*cols).collect()], ref)
    assert not problem, problem
