"""What leads lead to: follow-up by salespeople and revenue by campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.functions.money import money_sum
from forecourt.plans.analytics import COMPLETED

FOLLOW_UP_DAYS = 60


def lead_revenue_attribution(stg_leads: DataFrame, fct_sales: DataFrame) -> DataFrame:
    """Completed sales and revenue per month, channel and campaign of the customer's latest lead up to the sale.

    Leads and sales of a customer are put in one order of time, so each sale
    finds its lead in a single pass. A lead on the day of the sale counts; of
    leads made at the same moment the highest id does. Sales without any such
    lead are a group of their own.
    """
    leads = stg_leads.where("customer_id is not null and created_at is not null").dropDuplicates(["lead_id"]).select(
        "customer_id", F.to_date("created_at").alias("day"), F.lit(0).alias("is_sale"), "created_at", "lead_id",
        F.struct("source_channel", "campaign_name").alias("lead"), F.lit(None).cast("double").alias("sale_price"))
    sales = fct_sales.where(F.col("sale_status") == COMPLETED).select(
        "customer_id", F.col("sale_date").alias("day"), F.lit(1).alias("is_sale"), "sale_price")
    history = Window.partitionBy("customer_id").orderBy("day", "is_sale", "created_at", "lead_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = leads.unionByName(sales, allowMissingColumns=True).withColumn(
        "lead", F.last("lead", ignorenulls=True).over(history)).where("is_sale = 1")
    return credited.groupBy(
        fx.month_start("day").alias("sale_month"), F.col("lead").isNotNull().alias("has_lead"),
        F.col("lead.source_channel").alias("source_channel"), F.col("lead.campaign_name").alias("campaign_name"),
    ).agg(F.count(F.lit(1)).alias("sales"), money_sum("sale_price").cast("double").alias("revenue"))


def salesperson_lead_followup(
    stg_leads: DataFrame, dim_salespeople: DataFrame, fct_sales: DataFrame, fct_orders: DataFrame
) -> DataFrame:
    """Per salesperson and month, converted leads of their dealership's customers and how many they sold to in time.

    A customer belongs to every dealership that sold to them or serviced a
    vehicle for them, at any time. Leads are counted per dealership first and
    then handed to its salespeople, so the join isn't one row per lead and
    colleague.
    """
    leads = stg_leads.where("converted_flag and customer_id is not null and created_at is not null").dropDuplicates(
        ["lead_id"]).select("lead_id", "customer_id", F.to_date("created_at").alias("lead_date"),
                            fx.month_start("created_at").alias("lead_month"))
    staff = dim_salespeople.select("salesperson_id", "dealership_id")
    sales = fct_sales.where(F.col("sale_status") == COMPLETED).select("customer_id", "salesperson_id", "sale_date")
    belongs = sales.join(staff, "salesperson_id").select("customer_id", "dealership_id").unionByName(
        fct_orders.select("customer_id", "dealership_id")).distinct()
    converted = leads.join(belongs, "customer_id").groupBy("dealership_id", "lead_month").agg(
        F.count(F.lit(1)).alias("converted_leads"))
    in_time = F.datediff("sale_date", "lead_date").between(0, FOLLOW_UP_DAYS)
    sold = leads.join(sales, "customer_id").where(in_time).select("salesperson_id", "lead_month", "lead_id").distinct(
    ).groupBy("salesperson_id", "lead_month").agg(F.count(F.lit(1)).alias("sold"))
    out = staff.join(converted, "dealership_id").join(sold, ["salesperson_id", "lead_month"], "left")
    n_sold = F.coalesce("sold", F.lit(0)).cast("long")
    return out.select("salesperson_id", "lead_month", "converted_leads", n_sold.alias("sold_leads"),
                      (n_sold / F.col("converted_leads")).alias("sold_share"))
