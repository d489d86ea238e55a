"""Reports over the published models: scorecards, reviews and reconciliations.

Every report is a function of model DataFrames. Aggregations run partial
before the shuffle, so a dealership or part that carries a large share of
the rows does not concentrate work in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.functions.money import cents, exact_mean, money_sum
from forecourt.operators import null_safe_lookup
from forecourt.operators.sequence import previous_in_sequence, running_sums
from forecourt.plans.rules import payment_totals, with_reference_total
from forecourt.quality.checks import future_predicate

COMPLETED = "completed"
CENT = "0.01"
# Register precision of the distinct-count sketches (2^14 registers, about 0.8% error).
SKETCH_LG_K = 14
# Rank accuracy of the approximate quantiles (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000

# Columns checked for dates after the as-of date, per staged model.
FUTURE_CHECKED = [
    ("stg_salespeople", "hire_date"),
    ("stg_technicians", "hire_date"),
    ("stg_customers", "date_of_birth"),
    ("stg_customers", "created_at"),
    ("stg_leads", "created_at"),
    ("stg_vehicles", "acquisition_date"),
    ("stg_sales_transactions", "sale_date"),
    ("stg_service_orders", "started_at"),
    ("stg_service_orders", "completed_at"),
    ("stg_payments", "payment_date"),
]

# Quality flags on the published models.
FLAGS = [
    ("dim_customers", "is_valid_email"),
    ("dim_customers", "is_valid_date_of_birth"),
    ("dim_customers", "is_likely_duplicate"),
    ("dim_vehicles", "status_matches"),
    ("dim_vehicles", "is_valid_pricing"),
    ("dim_vehicles", "is_duplicate_vin"),
    ("dim_parts", "is_valid_pricing"),
    ("dim_parts", "is_valid_quantity"),
    ("fct_service_line_items", "is_valid_line"),
    ("fct_service_orders", "has_timestamp_anomaly"),
    ("int_service_order_totals", "totals_reconcile"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_table_counts(models, spec, agg_for) -> DataFrame:
    """One aggregate per table over its listed columns, stacked into rows."""
    by_table: dict[str, list[str]] = {}
    for table, col in spec:
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        parts.append(agg_for(models[table], table, cols))
    return _union(parts)


def future_dated_records(models, as_of: date) -> DataFrame:
    """Per checked column, the staged rows dated after midnight at the start of ``as_of``."""

    def agg_for(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        agg = df.agg(*[F.count_if(future_predicate(c, as_of)).alias(c) for c in cols])
        stack = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("future_rows")) for c in cols
        ]))
        return agg.select(stack.alias("r")).select("r.*")

    return _per_table_counts(models, FUTURE_CHECKED, agg_for)


def flag_rates_by_table(models) -> DataFrame:
    """True, false and NULL counts of every quality flag, one scan per model."""

    def agg_for(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in cols:
            aggs += [F.count_if(F.col(c)).alias(f"{c}__t"), F.count_if(~F.col(c)).alias(f"{c}__f"),
                     F.count_if(F.col(c).isNull()).alias(f"{c}__n")]
        stack = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("flag_name"),
                     F.col("__rows").alias("rows"), F.col(f"{c}__t").cast("long").alias("true_count"),
                     F.col(f"{c}__f").cast("long").alias("false_count"),
                     F.col(f"{c}__n").cast("long").alias("null_count")) for c in cols
        ]))
        return df.agg(*aggs).select(stack.alias("r")).select("r.*")

    return _per_table_counts(models, FLAGS, agg_for)


def payment_reconciliation(stg_payments: DataFrame, fct_sales: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Every paid sale or order as matched, overpaid, underpaid or unknown_reference."""
    resolved = with_reference_total(payment_totals(stg_payments), fct_sales, fct_orders)
    paid = F.coalesce(F.col("__paid"), F.lit(0).cast("decimal(28,2)"))
    difference = paid - cents("reference_total")
    status = (
        F.when(F.col("reference_total").isNull(), F.lit("unknown_reference"))
        .when(F.abs(difference) <= F.lit(CENT).cast("decimal(18,2)"), F.lit("matched"))
        .when(difference > 0, F.lit("overpaid"))
        .otherwise(F.lit("underpaid"))
    )
    return resolved.select(
        "reference_type", "reference_id", "payment_rows", paid.cast("double").alias("total_paid"), "reference_total",
        difference.cast("double").alias("difference"), status.alias("status"),
    )


def odometer_rollbacks(stg_service_orders: DataFrame) -> DataFrame:
    """Orders whose odometer reads lower than the vehicle's previous order (by start, then id).

    The previous order is found per vehicle and month of start, then stitched
    across months, so a vehicle with a very long history is not one task.
    """
    orders = stg_service_orders.where(F.col("vehicle_id").isNotNull()).select(
        "service_order_id", "vehicle_id", "started_at", "odometer_reading"
    )
    with_prev = previous_in_sequence(
        orders, "vehicle_id", ["started_at", "service_order_id"],
        {"service_order_id": "previous_service_order_id", "odometer_reading": "previous_odometer_reading"},
        F.trunc(F.col("started_at").cast("date"), "month"),
    )
    return with_prev.where(F.col("odometer_reading") < F.col("previous_odometer_reading"))


def completed_without_timestamp(raw_service_orders: DataFrame) -> DataFrame:
    """Completed orders whose completion text is not a usable time, with the raw text kept."""
    missing = (F.col("status") == COMPLETED) & fx.to_timestamp_lenient("completed_at").isNull()
    return raw_service_orders.where(missing).select(
        "service_order_id", "dealership_id", fx.to_timestamp("started_at").alias("started_at"),
        F.col("completed_at").alias("completed_at_raw"),
    )


def duplicate_vin_groups(dim_vehicles: DataFrame) -> DataFrame:
    """VINs held by several vehicles, with their ids in ascending order, for human review."""
    return (
        dim_vehicles.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("vehicle_count"),
            F.sort_array(F.collect_list("vehicle_id")).alias("vehicle_ids"),
            F.count_distinct("dealership_id").alias("dealership_count"),
        )
        .where(F.col("vehicle_count") > 1)
    )


def exact_duplicate_rows(raw: DataFrame, table: str, id_col: str) -> DataFrame:
    """Rows equal to another in every column but the id; each non-lowest id is reported."""
    others = [c for c in raw.columns if c != id_col]
    stats = raw.groupBy(*others).agg(F.min(id_col).alias("kept_id"), F.count(F.lit(1)).alias("group_size"))
    stats = stats.where(F.col("group_size") > 1)
    joined = null_safe_lookup(raw.select(id_col, *others), stats, others, how="inner")
    return joined.where(F.col(id_col) != F.col("kept_id")).select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("record_id"), "kept_id", "group_size"
    )


def exact_duplicate_raw_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats (all columns but the id) in raw customers, vehicles and sales."""
    return _union([
        exact_duplicate_rows(raw["raw_customers"], "raw_customers", "customer_id"),
        exact_duplicate_rows(raw["raw_vehicles"], "raw_vehicles", "vehicle_id"),
        exact_duplicate_rows(raw["raw_sales_transactions"], "raw_sales_transactions", "transaction_id"),
    ])


def dealership_monthly_kpis(mart_sales: DataFrame, mart_service: DataFrame) -> DataFrame:
    """Monthly sales and service per dealership; months on either side appear."""
    sales = mart_sales.groupBy(F.col("sale_month").alias("month"), "dealership_id").agg(
        F.sum("vehicles_sold").alias("vehicles_sold"), money_sum("total_revenue").alias("__sales")
    ).withColumn("__has_sales", F.lit(True))
    service = mart_service.groupBy(F.col("service_month").cast("date").alias("month"), "dealership_id").agg(
        F.sum("service_orders_count").alias("service_orders"), money_sum("total_service_revenue").alias("__service")
    )
    cond = sales["month"].eqNullSafe(service["month"]) & sales["dealership_id"].eqNullSafe(service["dealership_id"])
    joined = sales.join(service, cond, "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    from_sales = F.col("__has_sales").isNotNull()
    return joined.select(
        F.when(from_sales, sales["month"]).otherwise(service["month"]).alias("month"),
        F.when(from_sales, sales["dealership_id"]).otherwise(service["dealership_id"]).alias("dealership_id"),
        F.coalesce(F.col("vehicles_sold"), F.lit(0)).cast("long").alias("vehicles_sold"),
        F.coalesce(F.col("__sales"), zero).cast("double").alias("sales_revenue"),
        F.coalesce(F.col("service_orders"), F.lit(0)).cast("long").alias("service_orders"),
        F.coalesce(F.col("__service"), zero).cast("double").alias("service_revenue"),
    )


def top_salespeople_monthly(mart_sales: DataFrame, top: int = 3) -> DataFrame:
    """The best ``top`` salespeople by revenue per dealership and month; ties share a rank."""
    w = Window.partitionBy("sale_month", "dealership_id").orderBy(F.col("total_revenue").desc())
    ranked = mart_sales.select(
        "sale_month", "dealership_id", "salesperson_id", "total_revenue", F.rank().over(w).alias("revenue_rank")
    )
    return ranked.where(F.col("revenue_rank") <= top)


def technician_monthly_workload(fct_orders: DataFrame) -> DataFrame:
    """Completed orders, exact revenue and mean repair hours per technician and month of start."""
    completed = fct_orders.where(F.col("status") == COMPLETED)
    hours = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("completed_at")) / F.lit(3_600_000_000.0)
    return completed.groupBy(fx.month_start("started_at").alias("service_month"), "technician_id").agg(
        F.count(F.lit(1)).alias("orders_completed"),
        money_sum("total_amount").cast("double").alias("revenue"),
        F.avg(hours).alias("mean_duration_hours"),
    )


def part_usage_summary(fct_lines: DataFrame, dim_parts: DataFrame) -> DataFrame:
    """Usage per part on valid lines; the partial aggregate absorbs a hot part before the shuffle."""
    usage = fct_lines.where(F.col("is_valid_line") & F.col("part_id").isNotNull()).groupBy("part_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        money_sum("line_total").cast("double").alias("revenue"),
    )
    return usage.join(dim_parts.select("part_id", "part_number", "category"), "part_id", "left").select(
        "part_id", "part_number", "category", "line_count", "total_quantity", "revenue"
    )


def days_to_sale(fct_sales: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Completed sales per dealership and make: count, mean and longest days from acquisition to sale."""
    completed = fct_sales.where(F.col("sale_status") == COMPLETED).select("vehicle_id", "dealership_id", "sale_date")
    vehicles = dim_vehicles.select("vehicle_id", "make", "acquisition_date")
    days = F.datediff("sale_date", "acquisition_date")
    joined = completed.join(vehicles, "vehicle_id").where(days.isNotNull()).withColumn("__days", days)
    return joined.groupBy("dealership_id", "make").agg(
        F.count(F.lit(1)).alias("sales"),
        exact_mean(F.sum("__days").cast("decimal(38,0)"), F.count(F.lit(1))).alias("mean_days"),
        F.max("__days").alias("max_days"),
    )


def lead_conversion_by_channel(stg_leads: DataFrame) -> DataFrame:
    """Monthly leads per cleaned channel; re-delivered copies of a lead count once."""
    leads = stg_leads.dropDuplicates(["lead_id"])
    agg = leads.groupBy(fx.month_start("created_at").alias("lead_month"), "source_channel").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("converted_flag")).alias("converted")
    )
    return agg.select("lead_month", "source_channel", "leads", F.col("converted").cast("long").alias("converted"),
                      (F.col("converted") / F.col("leads")).alias("conversion_rate"))


def customer_lifetime_value(dim_customers: DataFrame, fct_sales: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Completed sales and service revenue per canonical customer.

    Facts are aggregated per customer before the join to the customer map, so
    the join carries one row per customer rather than one per fact row.
    """
    cmap = dim_customers.select("customer_id", "canonical_customer_id")
    sales = fct_sales.where(F.col("sale_status") == COMPLETED).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__sales"), money_sum("sale_price").alias("__sales_rev")
    )
    service = fct_orders.where(F.col("status") == COMPLETED).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__orders"), money_sum("total_amount").alias("__service_rev")
    )
    per_customer = cmap.join(sales, "customer_id", "left").join(service, "customer_id", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    return per_customer.groupBy("canonical_customer_id").agg(
        F.count(F.lit(1)).alias("member_customers"),
        F.coalesce(F.sum("__sales"), F.lit(0)).cast("long").alias("completed_sales"),
        F.coalesce(F.sum("__sales_rev"), zero).cast("double").alias("sales_revenue"),
        F.coalesce(F.sum("__orders"), F.lit(0)).cast("long").alias("service_orders"),
        F.coalesce(F.sum("__service_rev"), zero).cast("double").alias("service_revenue"),
    )


def inventory_aging(dim_vehicles: DataFrame, as_of: date) -> DataFrame:
    """In-stock vehicles per dealership and make: count, mean age in days and oldest acquisition."""
    stock = dim_vehicles.where((F.col("status") == "in_stock") & F.col("acquisition_date").isNotNull())
    age = F.datediff(F.lit(as_of), F.col("acquisition_date"))
    return stock.groupBy("dealership_id", "make").agg(
        F.count(F.lit(1)).alias("vehicles"),
        exact_mean(F.sum(age).cast("decimal(38,0)"), F.count(F.lit(1))).alias("mean_age_days"),
        F.min("acquisition_date").alias("oldest_acquisition_date"),
    )


def approx_distinct_customers_by_month(fct_sales: DataFrame) -> DataFrame:
    """Distinct buying customers per month and dealership from mergeable HLL sketches.

    Small groups are counted exactly by the sketch's list mode; large ones to
    within about one percent.
    """
    completed = fct_sales.where(F.col("sale_status") == COMPLETED)
    return completed.groupBy(fx.month_start("sale_date").alias("sale_month"), "dealership_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).cast("double").alias("estimated_customers")
    )


def approx_order_value_quantiles(fct_orders: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of completed order value per dealership."""
    completed = fct_orders.where(F.col("status") == COMPLETED)
    q = F.percentile_approx("total_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return completed.groupBy("dealership_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q")).select(
        "dealership_id", "orders", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def vehicle_gross_margin(fct_sales: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Completed sales against vehicle cost per month, dealership and make; loss sales counted."""
    completed = fct_sales.where(F.col("sale_status") == COMPLETED).select("vehicle_id", "dealership_id", "sale_date",
                                                                           "sale_price")
    joined = completed.join(dim_vehicles.select("vehicle_id", "make", "cost"), "vehicle_id")
    has_cost = F.col("cost").isNotNull()
    return joined.groupBy(fx.month_start("sale_date").alias("sale_month"), "dealership_id", "make").agg(
        F.count(F.lit(1)).alias("sales"),
        money_sum("sale_price").cast("double").alias("revenue"),
        money_sum("cost").cast("double").alias("vehicle_cost"),
        F.sum(F.when(has_cost, cents("sale_price") - cents("cost"))).cast("double").alias("gross_margin"),
        F.count_if(F.col("sale_price") < F.col("cost")).cast("long").alias("loss_sales"),
    )


def payment_aging(stg_payments: DataFrame, fct_sales: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Days from each completed sale or service order to the day its payments first cover its total.

    Payments are summed per reference and day before the running total, and
    running totals are split by month, so a heavily paid reference is not one
    sorted task. References never covered stay ``open``.
    """
    refs = (
        fct_sales.where(F.col("sale_status") == COMPLETED).select(
            F.lit("sale").alias("reference_type"), F.col("transaction_id").alias("reference_id"),
            F.col("sale_date").alias("reference_date"), F.col("sale_price").alias("reference_total"))
        .unionByName(fct_orders.where(F.col("status") == COMPLETED).select(
            F.lit("service").alias("reference_type"), F.col("service_order_id").alias("reference_id"),
            F.col("completed_at").cast("date").alias("reference_date"),
            F.col("total_amount").alias("reference_total")))
    )
    # Deliveries repeat payments; a payment counts once.
    daily = stg_payments.where(F.col("payment_date").isNotNull()).dropDuplicates(["payment_id"]).groupBy(
        "reference_type", "reference_id", "payment_date").agg(money_sum("amount").alias("paid_on_day"))
    daily = daily.join(refs.select("reference_type", "reference_id"), ["reference_type", "reference_id"], "left_semi")
    keyed = daily.withColumn("__ref", F.struct("reference_type", "reference_id"))
    running = running_sums(
        keyed.withColumn("paid_on_day", F.coalesce(F.col("paid_on_day"), F.lit(0).cast("decimal(28,2)"))),
        "__ref", ["payment_date"], {"paid_on_day": "paid_to_date"}, F.trunc("payment_date", "month"),
    )
    totals = refs.select("reference_type", "reference_id", cents("reference_total").alias("__total"))
    covered = running.join(totals, ["reference_type", "reference_id"]).where(
        F.col("paid_to_date") >= F.col("__total") - F.lit(CENT).cast("decimal(18,2)"))
    first_cover = covered.groupBy("reference_type", "reference_id").agg(
        F.min("payment_date").alias("paid_in_full_date"))
    paid = daily.groupBy("reference_type", "reference_id").agg(F.sum("paid_on_day").alias("__paid"))
    out = refs.join(paid, ["reference_type", "reference_id"], "left").join(
        first_cover, ["reference_type", "reference_id"], "left")
    return out.select(
        "reference_type", "reference_id", "reference_date", "reference_total",
        F.coalesce(F.col("__paid"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("total_paid"),
        "paid_in_full_date",
        F.datediff("paid_in_full_date", "reference_date").alias("days_to_paid"),
        F.when(F.col("paid_in_full_date").isNotNull(), F.lit("paid")).otherwise(F.lit("open")).alias("status"),
    )


REWORK_DAYS = 30


def technician_rework_rate(fct_orders: DataFrame) -> DataFrame:
    """Per technician and month, completed orders followed on the same vehicle by another order within 30 days."""
    orders = fct_orders.where(F.col("vehicle_id").isNotNull() & F.col("started_at").isNotNull()).select(
        "service_order_id", "vehicle_id", "technician_id", "started_at", "status",
        (-fx.epoch_micros("started_at")).alias("__desc_t"),
        (-F.col("service_order_id")).alias("__desc_id"),
    )
    month_index = F.year("started_at") * 12 + F.month("started_at")
    with_next = previous_in_sequence(
        orders, "vehicle_id", ["__desc_t", "__desc_id"], {"started_at": "next_started_at"}, -month_index,
    )
    done = with_next.where(F.col("status") == COMPLETED)
    rework = F.col("next_started_at").isNotNull() & (
        F.col("next_started_at") <= F.col("started_at") + F.expr(f"INTERVAL {REWORK_DAYS} DAYS"))
    agg = done.groupBy(fx.month_start("started_at").alias("service_month"), "technician_id").agg(
        F.count(F.lit(1)).alias("completed_orders"), F.count_if(rework).cast("long").alias("reworked_orders"))
    return agg.withColumn("rework_rate", F.col("reworked_orders") / F.col("completed_orders"))


def parts_reorder_report(fct_lines: DataFrame, fct_orders: DataFrame, dim_parts: DataFrame) -> DataFrame:
    """Parts whose stock on hand is below their average monthly use on valid service lines.

    Monthly use is the part's valid-line quantity over the number of months
    with any service order (a scalar subquery, computed once); usage is
    aggregated per part before the join to the catalogue, so a part on a
    large share of the lines is one partial sum.
    """
    months = fct_orders.select(fx.month_start("started_at").alias("m")).where(F.col("m").isNotNull()) \
        .agg(F.count_distinct("m")).scalar()
    usage = (fct_lines.where(F.col("is_valid_line") & F.col("part_id").isNotNull())
             .groupBy("part_id").agg(F.sum("quantity").cast("long").alias("total_quantity")))
    parts = dim_parts.select("part_id", "part_number", "dealership_id", "quantity_on_hand")
    avg_use = F.col("total_quantity").cast("decimal(38,0)") / months
    out = usage.join(parts, "part_id").withColumn("avg_monthly_use", F.round(avg_use, 2).cast("double"))
    return out.where(F.col("quantity_on_hand") < avg_use).select(
        "part_id", "part_number", "dealership_id", "quantity_on_hand", "total_quantity", "avg_monthly_use",
        F.round(avg_use - F.col("quantity_on_hand"), 2).cast("double").alias("shortfall"),
    )


CHURN_MONTHS = 12


def customer_churn_risk(
    dim_customers: DataFrame, fct_sales: DataFrame, fct_orders: DataFrame, as_of: date
) -> DataFrame:
    """Customers with past service visits and no visit or completed purchase in the 12 months before ``as_of``.

    What happened on or after ``as_of`` isn't known yet and doesn't count.
    """
    visits = fct_orders.where(F.col("started_at") < F.lit(as_of)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("service_visits"),
        F.max("started_at").alias("last_visit"),
        F.max_by("dealership_id", F.struct("started_at", "service_order_id")).alias("last_dealership_id"),
    )
    purchases = fct_sales.where((F.col("sale_status") == COMPLETED) & (F.col("sale_date") < F.lit(as_of))).groupBy(
        "customer_id").agg(F.max("sale_date").alias("last_purchase"))
    cutoff = F.add_months(F.lit(as_of), -CHURN_MONTHS)
    joined = (dim_customers.select("customer_id").join(visits, "customer_id")
              .join(purchases, "customer_id", "left"))
    last_activity = F.greatest(F.col("last_visit").cast("date"), F.col("last_purchase"))
    return joined.where(last_activity < cutoff).select(
        "customer_id", "last_dealership_id", "service_visits", F.col("last_visit").cast("date").alias("last_visit"),
        "last_purchase",
    )
