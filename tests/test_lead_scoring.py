from pyspark.sql import functions as F

from forecourt.plans import lead_scoring
from forecourt.plans.build import build_models
from forecourt.sources import load_sources


def test_lead_model_beats_chance_on_later_leads(spark, data_dir):
    m = build_models(load_sources(spark, f"{data_dir}/sf0.01"), None)
    feats = lead_scoring.lead_features(m["stg_leads"], m["stg_sales_transactions"], m["stg_service_orders"])
    model = lead_scoring.train_lead_model(feats)
    assert model.holdout_auc is not None and model.holdout_auc > 0.55
    scored = lead_scoring.score_leads(model, feats)
    assert scored.count() == m["stg_leads"].select("lead_id").distinct().count()
    assert scored.where(~F.col("conversion_probability").between(0.0, 1.0)).count() == 0


def test_history_counts_only_earlier_events(spark):
    # made-up customer timeline: one sale before the lead, one service visit after it
    leads = spark.createDataFrame([(1, 7, "web", None, "2024-05-01 12:00:00", True)],
                                  "lead_id long, customer_id long, source_channel string, campaign_name string, "
                                  "created_at string, converted_flag boolean").withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz"))
    sales = spark.createDataFrame([(7, "2024-04-01", "completed"), (7, "2024-04-02", "cancelled")],
                                  "customer_id long, sale_date string, sale_status string").withColumn(
        "sale_date", F.col("sale_date").cast("date"))
    orders = spark.createDataFrame([(7, "2024-06-01 08:00:00")], "customer_id long, started_at string").withColumn(
        "started_at", F.col("started_at").cast("timestamp_ntz"))
    row = lead_scoring.lead_features(leads, sales, orders).first()
    assert (row.prior_purchases, row.prior_service_visits, row.label) == (1.0, 0.0, 1.0)
