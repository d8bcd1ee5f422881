"""Reports on how customers buy over time: segments and cohorts.

Both count a customer's carts before anything else, so one who owns very many is a few rows.
Carts without a known customer are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.bands import band, band_starts
from retail_marts.plans.ingest import RawTables
from retail_marts.sources.warehouse import Warehouse

MEASURES = "reports/customer_measures"


def customer_segments(wh: Warehouse) -> DataFrame:
    """One row per customer with carts: latest cart, number of carts, revenue, and a score from 1 to 5 for each.

    A score tells which fifth of the customers one belongs to; 5 is the latest, most or highest.
    """
    raw = RawTables.from_warehouse(wh)
    measures = raw.carts.groupBy("user_id").agg(
        F.max("ingested_at").alias("last_cart_at"), F.count(F.lit(1)).alias("carts"), F.sum("discounted_total").alias("discounted_revenue"))
    # Stored, since every score takes a pass over all customers.
    wh.replace(MEASURES, measures.join(raw.users.select("user_id"), "user_id", "left_semi"))
    measured = wh.read(MEASURES)
    scored = {"recency_score": F.unix_micros("last_cart_at"), "frequency_score": F.col("carts"), "value_score": F.col("discounted_revenue")}
    return measured.select("*", *[band(measure, band_starts(measured, measure, 5)).alias(score) for score, measure in scored.items()])


def customer_cohorts(carts: DataFrame, users: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first cart, with their carts and spend in every month that has any."""
    monthly = carts.groupBy("user_id", F.trunc("ingested_at", "month").alias("spend_month")).agg(
        F.count(F.lit(1)).alias("carts"), F.sum("discounted_total").alias("revenue"))
    known = monthly.join(users.select("user_id"), "user_id", "left_semi")
    cohort = F.min("spend_month").over(Window.partitionBy("user_id"))
    cohorts = known.withColumn("cohort_month", cohort).groupBy("cohort_month", "spend_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("carts").alias("carts"), F.sum("revenue").cast("decimal(22,2)").alias("discounted_revenue"))
    # All customers of a cohort are active in its first month.
    founders = F.when(F.col("spend_month") == F.col("cohort_month"), F.col("active_customers"))
    return cohorts.select(
        "cohort_month", "spend_month", F.max(founders).over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "active_customers", "carts", "discounted_revenue")
