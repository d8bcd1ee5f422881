"""What the loads did over time, which the raw tables overwrite.

Each report takes the winning record of every key and load and passes once over each key in
load order. A key has at most one such row per load, so no key is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.operators import checks
from retail_marts.operators.checks import union_all
from retail_marts.operators.upsert import RANK, latest_per_key
from retail_marts.plans import ingest
from retail_marts.sources.feeds import Feeds


def _value(rows: DataFrame) -> Column:
    """A hash of everything a raw row stores but its load time; hashing skips NULLs, so they are hashed as well."""
    stored = [c for c in rows.columns if c != "ingested_at" and not c.startswith("_")]
    return F.xxhash64(*stored, *(F.col(c).isNull() for c in stored))


def _changes(rows: DataFrame, keys: list[str], load: Column) -> DataFrame:
    """Per load with records: keys it inserted and keys it changed."""
    seen = rows.select(*keys, load.alias("load_key"), _value(rows).alias("value"), RANK)
    versions = latest_per_key(seen, [*keys, "load_key"], dealt_by=keys)
    before = F.lag("value").over(Window.partitionBy(*keys).orderBy(RANK))
    steps = versions.select("load_key", "value", before.alias("before"))
    return steps.groupBy("load_key").agg(
        F.count_if(F.col("before").isNull()).alias("inserted"), F.count_if(F.col("before") != F.col("value")).alias("changed"))


def _diff(target: str, rows: DataFrame, keys: list[str], load: Column, loads: DataFrame) -> DataFrame:
    """One row per accepted load. ``loads`` has ``load_key``, ``at`` (their order) and ``era``, a coarse part of it.

    The running count of keys adds up within each era and over the few eras, so no task sees all loads.
    """
    found = loads.join(_changes(rows, keys, load), "load_key", "left").fillna(0, ["inserted", "changed"])
    eras = found.groupBy("era").agg(F.sum("inserted").alias("n"))
    earlier = Window.orderBy("era").rowsBetween(Window.unboundedPreceding, -1)
    eras = eras.select("era", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    total = F.col("earlier") + F.sum("inserted").over(Window.partitionBy("era").orderBy("at"))
    counted = found.join(eras, "era").withColumn("total", total)
    return counted.select(
        F.lit(target).alias("target_table"), "load_key", "inserted", "changed", (F.col("total") - F.col("inserted") - F.col("changed")).alias("unchanged"))


def _accepted(feed: DataFrame, rules: Column) -> tuple[DataFrame, DataFrame]:
    """The records of accepted loads, and these loads in order."""
    summary = ingest.load_summary(feed, "load_id", rules)
    loads = summary.where(F.col("error_message").isNull()).select(
        "load_key", F.struct("load_key").alias("at"), F.floor(F.col("load_key") / 1000).alias("era"))
    return ingest.accepted_only(feed, "load_id", summary), loads


def load_diff(feeds: Feeds) -> DataFrame:
    """Per raw table and accepted load: keys inserted, keys changed in any stored value, and all others."""
    products, product_loads = _accepted(feeds.products, checks.product_rules())
    carts, cart_loads = _accepted(feeds.carts, checks.cart_rules())
    users = feeds.users.drop("password")
    envelopes = ingest.envelope_decisions(users, feeds.manifests).where(F.col("error_message").isNull()).select("envelope_id", "extracted_at")
    snapshots = envelopes.select(
        F.col("envelope_id").alias("load_key"), F.struct("extracted_at", "envelope_id").alias("at"), F.to_date("extracted_at").alias("era"))
    by_load = F.col(f"{RANK}.unit")
    return union_all([
        _diff(schemas.RAW_PRODUCTS_TABLE, ingest.product_rows(products), ["product_id"], by_load, product_loads),
        _diff(schemas.RAW_CARTS_TABLE, ingest.cart_rows(carts), ["cart_id"], by_load, cart_loads),
        _diff(schemas.RAW_CART_ITEMS_TABLE, ingest.cart_line_rows(carts), ["cart_id", "line_number"], by_load, cart_loads),
        _diff(schemas.RAW_USERS_TABLE, ingest.user_rows(users, envelopes), ["user_id"], F.col(f"{RANK}.seq"), snapshots),
    ])


def product_price_history(feed: DataFrame) -> DataFrame:
    """One row per product and unbroken stretch of loads with the same price and discount.

    ``from_load`` set them and ``to_load`` replaced them; it is NULL while they hold.
    """
    accepted, _ = _accepted(feed, checks.product_rules())
    rows = ingest.product_rows(accepted).select("product_id", F.col(f"{RANK}.unit").alias("load"), "price", "discount_percentage", RANK)
    versions = latest_per_key(rows, ["product_id", "load"], dealt_by=["product_id"])
    by_load = Window.partitionBy("product_id").orderBy("load")
    offer = F.struct("price", "discount_percentage")
    starts = versions.withColumn("same", F.lag(offer).over(by_load).eqNullSafe(offer)).where(~F.col("same"))
    return starts.select(
        "product_id", F.col("load").alias("from_load"), "price", "discount_percentage", F.lead("load").over(by_load).alias("to_load"))
