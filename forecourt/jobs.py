"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A job reads ``<root>/raw_<table>.parquet``, builds what it needs lazily and
returns the result DataFrame. Jobs that publish tables write them to the
session's table store (``spark.forecourt.warehouse``, else under the SQL
warehouse folder). The as-of date comes from ``spark.forecourt.asOf`` when set.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import analytics, audit, bridge, build, followup, identity, lead_scoring, profile, review, rules, washout
from forecourt.plans.suite import dealership_checks, run_dealership_suite
from forecourt.session import reliable_checkpoint, resolve_as_of
from forecourt.sources import TableStore, load_sources, new_run_id, publish_views, row_counts


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_sources(spark, root)


def _models(spark: SparkSession, root: str, as_of: date | None = None) -> dict[str, DataFrame]:
    return build.build_models(_raw(spark, root), resolve_as_of(spark, as_of))


def _publish_one(spark: SparkSession, name: str, df: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Write one mart as a new version, publish it and return the stored rows."""
    store = TableStore(spark, warehouse)
    run_id = new_run_id()
    store.write(name, df, run_id)
    stored = store.read_version(name, run_id, df.schema)
    store.publish(run_id, {name: stored.count()})
    return stored


# ---------------------------------------------------------------- pipeline

def load_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Load and validate the eleven raw tables, register them as views, count rows."""
    raw = _raw(spark, root)
    publish_views(raw)
    return row_counts(raw)


def build_marts(spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None) -> DataFrame:
    """Build all 25 models and publish the eleven marts; one row per mart with its row count."""
    store = TableStore(spark, warehouse)
    _, _, counts = build.build_marts(spark, _raw(spark, root), store, resolve_as_of(spark, as_of))
    return counts


def run_quality_suite(
    spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Every check's failing-row count and status (pass, warn or error).

    The models are written once as an unpublished run and checked from there.
    """
    store = TableStore(spark, warehouse)
    models = build.store_checked_models(_raw(spark, root), store, resolve_as_of(spark, as_of), new_run_id())
    return run_dealership_suite(models)


def full_build(spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None) -> DataFrame:
    """Load, build, check; publish the marts only when no error-level check fails."""
    store = TableStore(spark, warehouse)
    _, report = build.full_build(spark, _raw(spark, root), store, resolve_as_of(spark, as_of))
    return report


def _audited(
    spark: SparkSession, raw: dict[str, DataFrame], marts: Iterable[str], as_of: date | None = None,
    warehouse: str | None = None,
) -> build.Models:
    """The models, with the columns that audits read of the given marts stored as an unpublished run."""
    columns = {name: audit.AUDITED_COLUMNS[name] for name in marts}
    return build.store_columns(raw, TableStore(spark, warehouse), resolve_as_of(spark, as_of), new_run_id(), columns)


def data_quality_audit(
    spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Raw-versus-cleaned previews of phones, states, duplicate VINs and order variances."""
    raw = _raw(spark, root)
    return audit.data_quality_audit(_audited(spark, raw, audit.AUDITED_COLUMNS, as_of, warehouse), raw)


# ---------------------------------------------------------------- staging and intermediate

def _model(name: str):
    def job(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
        return _models(spark, root, as_of)[name]

    job.__name__ = name
    job.__doc__ = f"The {name} model over the raw tables under ``root``."
    return job


stg_dealerships = _model("stg_dealerships")
stg_salespeople = _model("stg_salespeople")
stg_technicians = _model("stg_technicians")
stg_customers = _model("stg_customers")
stg_leads = _model("stg_leads")
stg_vehicles = _model("stg_vehicles")
stg_sales_transactions = _model("stg_sales_transactions")
stg_parts = _model("stg_parts")
stg_service_orders = _model("stg_service_orders")
stg_service_line_items = _model("stg_service_line_items")
stg_payments = _model("stg_payments")
int_customer_dedup = _model("int_customer_dedup")
int_service_order_totals = _model("int_service_order_totals")
int_vehicle_sale_status = _model("int_vehicle_sale_status")


# ---------------------------------------------------------------- marts (written and published)

def _mart(name: str):
    def job(spark: SparkSession, root: str, as_of: date | None = None, warehouse: str | None = None) -> DataFrame:
        return _publish_one(spark, name, _models(spark, root, as_of)[name], warehouse)

    job.__name__ = name
    job.__doc__ = f"Build {name}, write it as a new published version and return the stored rows."
    return job


dim_dealerships = _mart("dim_dealerships")
dim_salespeople = _mart("dim_salespeople")
dim_technicians = _mart("dim_technicians")
dim_customers = _mart("dim_customers")
dim_vehicles = _mart("dim_vehicles")
dim_parts = _mart("dim_parts")
fct_sales_transactions = _mart("fct_sales_transactions")
fct_service_line_items = _mart("fct_service_line_items")
fct_service_orders = _mart("fct_service_orders")
mart_sales_performance = _mart("mart_sales_performance")
mart_service_revenue = _mart("mart_service_revenue")


# ---------------------------------------------------------------- business rules

def line_total_drift(spark: SparkSession, root: str) -> DataFrame:
    """Warn: staged lines whose recorded total is more than a cent from quantity times price."""
    return rules.line_total_drift(_models(spark, root)["stg_service_line_items"])


def orphaned_sale_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Error: sales-fact rows whose vehicle is not in the vehicle dimension."""
    m = _models(spark, root)
    return rules.orphaned_sale_vehicles(m["fct_sales_transactions"], m["dim_vehicles"])


def sales_before_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """Error: sales dated strictly before their vehicle's acquisition."""
    m = _models(spark, root)
    return rules.sales_before_acquisition(m["fct_sales_transactions"], m["dim_vehicles"])


def overpaid_references(spark: SparkSession, root: str) -> DataFrame:
    """Warn: sales or service orders paid more than 50 above their mart total."""
    m = _models(spark, root)
    return rules.overpaid_references(m["stg_payments"], m["fct_sales_transactions"], m["fct_service_orders"])


def completed_before_started(spark: SparkSession, root: str) -> DataFrame:
    """Error: service-fact orders completed before they started."""
    return rules.completed_before_started(_models(spark, root)["fct_service_orders"])


def unreconciled_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Error: fact orders more than a cent from the sum of their valid lines."""
    m = _models(spark, root)
    return rules.unreconciled_order_totals(m["fct_service_orders"], m["fct_service_line_items"])


def salvage_listed_as_certified(spark: SparkSession, root: str) -> DataFrame:
    """Warn: in-stock certified vehicles with a salvage title."""
    return rules.salvage_listed_as_certified(_models(spark, root)["dim_vehicles"])


def vehicles_sold_twice(spark: SparkSession, root: str) -> DataFrame:
    """Error: vehicles with more than one completed sale."""
    return rules.vehicles_sold_twice(_models(spark, root)["fct_sales_transactions"])


# ---------------------------------------------------------------- audit previews

def raw_phone_sample(spark: SparkSession, root: str) -> DataFrame:
    """Audit: the eight lowest-id raw customer phones as typed."""
    return audit.raw_phone_sample(_raw(spark, root)["raw_customers"])


def raw_state_variants(spark: SparkSession, root: str) -> DataFrame:
    """Audit: up to twelve distinct raw state spellings."""
    return audit.raw_state_variants(_raw(spark, root)["raw_customers"])


def raw_duplicate_vins(spark: SparkSession, root: str) -> DataFrame:
    """Audit: up to five raw VINs on more than one row."""
    return audit.raw_duplicate_vins(_raw(spark, root)["raw_vehicles"])


def raw_total_variances(spark: SparkSession, root: str) -> DataFrame:
    """Audit: up to five raw orders whose total disagrees with their raw lines."""
    raw = _raw(spark, root)
    return audit.raw_total_variances(raw["raw_service_orders"], raw["raw_service_line_items"])


def clean_phone_sample(spark: SparkSession, root: str) -> DataFrame:
    """Audit: the eight lowest-id cleaned customer phones."""
    return audit.clean_phone_sample(_audited(spark, _raw(spark, root), ["dim_customers"])["dim_customers"])


def clean_state_values(spark: SparkSession, root: str) -> DataFrame:
    """Audit: up to twelve distinct cleaned customer states."""
    return audit.clean_state_values(_audited(spark, _raw(spark, root), ["dim_customers"])["dim_customers"])


def mart_total_variances(spark: SparkSession, root: str) -> DataFrame:
    """Audit: up to five fact orders still unreconciled after repair."""
    m = _audited(spark, _raw(spark, root), ["fct_service_orders", "fct_service_line_items"])
    return audit.mart_total_variances(m["fct_service_orders"], m["fct_service_line_items"])



# ---------------------------------------------------------------- reports

def future_dated_records(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Staged rows dated after the as-of date, per checked column."""
    as_of = resolve_as_of(spark, as_of)
    return analytics.future_dated_records(_models(spark, root, as_of), as_of)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every paid sale or order as matched, overpaid, underpaid or unknown_reference."""
    m = _models(spark, root)
    return analytics.payment_reconciliation(m["stg_payments"], m["fct_sales_transactions"], m["fct_service_orders"])


def odometer_rollbacks(spark: SparkSession, root: str) -> DataFrame:
    """Service orders reading a lower odometer than the vehicle's previous order."""
    return analytics.odometer_rollbacks(_models(spark, root)["stg_service_orders"])


def completed_without_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Completed service orders without a usable completion time."""
    return analytics.completed_without_timestamp(_raw(spark, root)["raw_service_orders"])


def duplicate_vin_groups(spark: SparkSession, root: str) -> DataFrame:
    """VINs shared by several vehicles in the dimension, with their ids."""
    return analytics.duplicate_vin_groups(_models(spark, root)["dim_vehicles"])


def exact_duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw customers, vehicles and sales repeating another row in all but the id."""
    return analytics.exact_duplicate_raw_rows(_raw(spark, root))


def dealership_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly completed sales and service revenue per dealership."""
    m = _models(spark, root)
    return analytics.dealership_monthly_kpis(m["mart_sales_performance"], m["mart_service_revenue"])


def top_salespeople_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The three best salespeople by revenue per dealership and month, ties kept."""
    return analytics.top_salespeople_monthly(_models(spark, root)["mart_sales_performance"])


def technician_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue and mean repair hours per technician and month."""
    return analytics.technician_monthly_workload(_models(spark, root)["fct_service_orders"])


def part_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity and revenue per part on valid service lines."""
    m = _models(spark, root)
    return analytics.part_usage_summary(m["fct_service_line_items"], m["dim_parts"])


def days_to_sale(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest days from acquisition to completed sale per dealership and make."""
    m = _models(spark, root)
    return analytics.days_to_sale(m["fct_sales_transactions"], m["dim_vehicles"])


def lead_conversion_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly leads and conversion rate per cleaned source channel."""
    return analytics.lead_conversion_by_channel(_models(spark, root)["stg_leads"])


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales and service revenue per canonical customer."""
    m = _models(spark, root)
    return analytics.customer_lifetime_value(m["dim_customers"], m["fct_sales_transactions"], m["fct_service_orders"])


def inventory_aging(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """In-stock vehicles per dealership and make with mean and oldest age."""
    as_of = resolve_as_of(spark, as_of)
    return analytics.inventory_aging(_models(spark, root, as_of)["dim_vehicles"], as_of)


def flag_rates_by_table(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """True, false and NULL counts of every quality flag on the models."""
    return analytics.flag_rates_by_table(_models(spark, root, as_of))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct buying customers per month and dealership."""
    return analytics.approx_distinct_customers_by_month(_models(spark, root)["fct_sales_transactions"])


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of completed order value per dealership."""
    return analytics.approx_order_value_quantiles(_models(spark, root)["fct_service_orders"])


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked through shared phone, email or full address, as clusters."""
    return identity.customer_identity_clusters(_models(spark, root)["dim_customers"])


# ---------------------------------------------------------------- review tables

def reject_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every dropped raw row with its first reason, written as a quarantine table beside the marts."""
    raw = _raw(spark, root)
    report = review.reject_report(raw, build.build_models(raw, resolve_as_of(spark)))
    return _publish_one(spark, "reject_report", report, warehouse)


def raw_type_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw values a strict staging conversion would reject."""
    return review.raw_type_validation(_raw(spark, root))


def check_failure_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The violating rows of every check, stored for later inspection."""
    store = TableStore(spark, warehouse)
    models = build.materialize_models(_raw(spark, root), store, resolve_as_of(spark), new_run_id())
    rows = review.check_failure_rows(dealership_checks(models))
    return _publish_one(spark, "check_failure_rows", rows, warehouse)


# ---------------------------------------------------------------- lead scoring

def lead_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the lead conversion model on earlier leads and score every lead."""
    m = _models(spark, root)
    feats = lead_scoring.lead_features(m["stg_leads"], m["stg_sales_transactions"], m["stg_service_orders"])
    feats = reliable_checkpoint(feats)
    model = lead_scoring.train_lead_model(feats)
    return lead_scoring.score_leads(model, feats)


def vehicle_gross_margin(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales against vehicle cost per month, dealership and make."""
    m = _models(spark, root)
    return analytics.vehicle_gross_margin(m["fct_sales_transactions"], m["dim_vehicles"])


def payment_aging(spark: SparkSession, root: str) -> DataFrame:
    """Days from each completed sale or order to the day its payments cover it."""
    m = _models(spark, root)
    return analytics.payment_aging(m["stg_payments"], m["fct_sales_transactions"], m["fct_service_orders"])


def technician_rework_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per technician and month, completed orders followed by a revisit within 30 days."""
    return analytics.technician_rework_rate(_models(spark, root)["fct_service_orders"])


def parts_reorder_report(spark: SparkSession, root: str) -> DataFrame:
    """Parts whose stock on hand is below their average monthly use on valid service lines."""
    m = _models(spark, root)
    return analytics.parts_reorder_report(m["fct_service_line_items"], m["fct_service_orders"], m["dim_parts"])


def customer_churn_risk(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Customers with service history but no visit or purchase in the twelve months before the as-of date."""
    as_of = resolve_as_of(spark, as_of)
    m = _models(spark, root, as_of)
    return analytics.customer_churn_risk(m["dim_customers"], m["fct_sales_transactions"], m["fct_service_orders"],
                                         as_of)


def lead_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales and revenue per month, channel and campaign of the lead that came before."""
    m = _models(spark, root)
    return followup.lead_revenue_attribution(m["stg_leads"], m["fct_sales_transactions"])


def salesperson_lead_followup(spark: SparkSession, root: str) -> DataFrame:
    """Per salesperson and month, converted leads of their dealership and the share they sold to within 60 days."""
    m = _models(spark, root)
    return followup.salesperson_lead_followup(
        m["stg_leads"], m["dim_salespeople"], m["fct_sales_transactions"], m["fct_service_orders"])


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """How recorded revenue becomes published revenue, per month and dealership."""
    raw = _raw(spark, root)
    m = build.build_models(raw, resolve_as_of(spark))
    return bridge.revenue_bridge(m, review.reject_report(raw, m))


def profile_tables(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Profile every column of the raw tables and of the marts built from them."""
    raw = _raw(spark, root)
    m = build.build_models(raw, resolve_as_of(spark, as_of))
    return profile.profile_tables({**raw, **{name: m[name] for name in build.MARTS}})


def trade_in_washout(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit of each completed sale, its trade-in followed through later sales."""
    m = _models(spark, root)
    return washout.trade_in_washout(m["fct_sales_transactions"], m.keys_of("dim_vehicles", "stg_vehicles"))


def resolve_customer_persons(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each customer id, nicknames included; members of a household stay apart."""
    return identity.resolve_customer_persons(_raw(spark, root)["raw_customers"])
