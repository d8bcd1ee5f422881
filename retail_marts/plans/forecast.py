"""Forecast how many units of each product will sell in a month, from the months before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators import checks
from retail_marts.operators.flatten import CART_DOC_FIELDS, record_rank
from retail_marts.plans import ingest

# What a month's sales count for in the forecast, against those of the month after it.
FADING = 0.9


def demand_forecast(cart_feed: DataFrame, month: date) -> DataFrame:
    """Expected and actual units in ``month`` of every product that was on a cart in an earlier month.

    The forecast is the mean over all earlier months, recent ones counting more. A cart counts once,
    in the month of its first accepted record, so one that is sent again isn't new demand. A month
    without any cart is missing data and left out; one without the product counts as no demand.
    """
    accepted = ingest.accepted_only(cart_feed, "load_id", ingest.load_summary(cart_feed, "load_id", checks.cart_rules()))
    lines = F.transform("products", lambda line: F.struct(line["id"].alias("product_id"), line["quantity"].alias("quantity")))
    records = accepted.select(
        "id", F.trunc("fetched_at", "month").alias("sold_in"), lines.alias("lines"),
        record_rank(F.col("load_id"), F.col("seq"), F.col("fetched_at"), CART_DOC_FIELDS).alias("rank"))
    first = F.row_number().over(Window.partitionBy("id").orderBy("rank"))
    carts = records.withColumn("position", first).where("position = 1")
    # A cart without lines gives a row without a product, which still shows that its month has data.
    monthly = carts.select("sold_in", F.inline_outer("lines")).where(F.col("sold_in") <= F.lit(month)).groupBy("sold_in", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    earlier = F.col("sold_in") < F.lit(month)
    weight = F.pow(F.lit(FADING), F.months_between(F.lit(month), "sold_in"))
    all_months = monthly.where(earlier).select("sold_in").distinct().agg(F.sum(weight)).scalar()
    return monthly.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.when(earlier, F.col("units") * weight)).alias("faded"),
        F.coalesce(F.sum(F.when(~earlier, F.col("units"))), F.lit(0)).alias("actual_units"),
    ).where(F.col("faded").isNotNull()).select(
        "product_id", F.round(F.greatest(F.col("faded") / all_months, F.lit(0.0)), 4).alias("expected_units"), "actual_units")
