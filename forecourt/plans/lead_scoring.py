"""Lead conversion scoring with Spark MLlib.

Each distinct lead gets features from its cleaned channel, its campaign and
the customer's history before the lead was created: completed purchases and
service visits. Histories come from one pass over a per-customer event
timeline (leads, sales and service orders sorted by time), so no lead is ever
paired with every event of its customer. A logistic regression is trained
on the leads with a recorded conversion flag created before a time cut-off
and evaluated on the later ones; every lead is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import epoch_micros
from forecourt.operators.sequence import running_sums

NUMERIC_FEATURES = ["has_campaign", "campaign_words", "known_customer", "prior_purchases", "prior_service_visits",
                    "lead_month_of_year"]
# Campaigns are open-ended text, so each is hashed to one of this many indicators.
CAMPAIGN_FEATURES = 256
# Share of the labelled leads, by creation time, used for training.
TRAIN_SHARE = 0.8


@dataclass
class LeadModel:
    """A fitted lead pipeline, its training cut-off and its held-out AUC."""
    model: PipelineModel
    cutoff: object
    holdout_auc: float | None


def lead_features(stg_leads: DataFrame, stg_sales: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per distinct lead with its features and label."""
    leads = stg_leads.dropDuplicates(["lead_id"])
    timeline = (
        leads.where(F.col("customer_id").isNotNull()).select(
            "customer_id", F.col("created_at").alias("t"), F.lit(0).alias("kind"), "lead_id",
            F.lit(0).alias("purchase"), F.lit(0).alias("visit"))
        .unionByName(stg_sales.where(F.col("sale_status") == "completed").select(
            "customer_id", F.col("sale_date").cast("timestamp_ntz").alias("t"), F.lit(1).alias("kind"),
            F.lit(None).cast("long").alias("lead_id"), F.lit(1).alias("purchase"), F.lit(0).alias("visit")))
        .unionByName(stg_orders.select(
            "customer_id", F.col("started_at").alias("t"), F.lit(1).alias("kind"),
            F.lit(None).cast("long").alias("lead_id"), F.lit(0).alias("purchase"), F.lit(1).alias("visit")))
        .where(F.col("customer_id").isNotNull() & F.col("t").isNotNull())
    )
    # Events strictly before the lead: at equal times the lead sorts first,
    # and its own row adds nothing. Sums run per customer and month.
    history = running_sums(
        timeline.withColumn("__seq", F.monotonically_increasing_id()), "customer_id", ["t", "kind", "__seq"],
        {"purchase": "prior_purchases", "visit": "prior_service_visits"}, F.trunc(F.col("t").cast("date"), "month"),
    ).where(F.col("kind") == 0).select("lead_id", "prior_purchases", "prior_service_visits")
    feats = leads.join(history, "lead_id", "left")
    return feats.select(
        "lead_id", "customer_id", "created_at",
        F.coalesce(F.col("source_channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(F.lower(F.trim("campaign_name")), F.lit("")).alias("campaign"),
        F.col("campaign_name").isNotNull().cast("double").alias("has_campaign"),
        F.coalesce(F.size(F.split(F.trim(F.col("campaign_name")), " +")), F.lit(0)).cast("double")
        .alias("campaign_words"),
        F.col("customer_id").isNotNull().cast("double").alias("known_customer"),
        F.coalesce(F.col("prior_purchases"), F.lit(0)).cast("double").alias("prior_purchases"),
        F.coalesce(F.col("prior_service_visits"), F.lit(0)).cast("double").alias("prior_service_visits"),
        F.coalesce(F.month("created_at"), F.lit(0)).cast("double").alias("lead_month_of_year"),
        F.col("converted_flag").cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_index"], outputCols=["channel_vec"], handleInvalid="keep"),
        FeatureHasher(inputCols=["campaign"], outputCol="campaign_vec", numFeatures=CAMPAIGN_FEATURES),
        VectorAssembler(inputCols=["channel_vec", "campaign_vec", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_lead_model(features: DataFrame) -> LeadModel:
    """Fit on the earlier labelled leads; report the area under ROC on the later ones."""
    labelled = features.where(F.col("label").isNotNull() & F.col("created_at").isNotNull())
    ts = labelled.select(epoch_micros("created_at").alias("us"))
    q = ts.approxQuantile("us", [TRAIN_SHARE], 0.001)
    cutoff = q[0] if q else None
    us = epoch_micros("created_at")
    train = labelled if cutoff is None else labelled.where(us <= cutoff)
    test = labelled if cutoff is None else labelled.where(us > cutoff)
    model = _pipeline().fit(train)
    auc = None
    if test.limit(1).count():
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return LeadModel(model, cutoff, auc)


def score_leads(lead_model: LeadModel, features: DataFrame) -> DataFrame:
    """Every lead with its conversion probability and whether it was in the training window."""
    us = epoch_micros("created_at")
    scored = lead_model.model.transform(features)
    in_training = F.col("label").isNotNull() & (us <= F.lit(lead_model.cutoff)) if lead_model.cutoff is not None \
        else F.col("label").isNotNull()
    return scored.select(
        "lead_id", "customer_id", "channel", "prior_purchases", "prior_service_visits",
        vector_to_array("probability")[1].alias("conversion_probability"),
        (F.col("prediction") == 1.0).alias("predicted_conversion"),
        F.col("label").cast("boolean").alias("converted_flag"),
        F.coalesce(in_training, F.lit(False)).alias("in_training"),
    )
