"""Sales with product and customer attributes as they stood when each line was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators import checks
from retail_marts.operators.as_of import as_of
from retail_marts.operators.upsert import RANK
from retail_marts.plans import ingest
from retail_marts.sources.feeds import Feeds
from retail_marts.sources.warehouse import Warehouse


def _versions(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    """Products and customers as each accepted load gave them, with its ``load_id``."""
    summary = ingest.load_summary(feeds.products, "load_id", checks.product_rules())
    products = ingest.product_rows(ingest.accepted_only(feeds.products, "load_id", summary))
    products = products.select("product_id", F.col(f"{RANK}.unit").alias("load_id"), RANK, "category", "brand", F.col("price").alias("list_price"))
    people = feeds.users.drop("password")
    envelopes = ingest.envelope_decisions(people, feeds.manifests).where(F.col("error_message").isNull()).select("envelope_id", "extracted_at")
    users = ingest.user_rows(people, envelopes).select(
        "user_id", F.col(f"{RANK}.seq").alias("envelope_id"), RANK, F.col("address_city").alias("user_city"), F.col("address_country").alias("user_country"))
    return products, users.join(feeds.manifests.select("envelope_id", "load_id"), "envelope_id")


def sales_as_sold(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """One row per stored cart line, with what its product and customer were by the load that it came from.

    A product or customer that arrived later has the values it arrived with; one that never did has
    NULLs. Customers are looked up for carts, not lines, as one of them may own very many.
    """
    products, users = _versions(feeds)
    lines = wh.read(ingest.CART_ITEMS).withColumn("load_id", F.col(f"{RANK}.unit"))
    owners = wh.read(ingest.CARTS).select("cart_id", "user_id").join(wh.read(ingest.USERS).select("user_id"), "user_id")
    carts = lines.select("cart_id", "load_id").distinct().join(owners, "cart_id")
    buyers = carts.join(as_of(carts, users, "user_id", "load_id", RANK, ["user_city", "user_country"]), ["user_id", "load_id"], "left")
    listed = as_of(lines.where(F.col("product_id").isNotNull()), products, "product_id", "load_id", RANK, ["category", "brand", "list_price"])
    sold = lines.join(listed, ["product_id", "load_id"], "left").join(buyers, ["cart_id", "load_id"], "left")
    return sold.select(
        "cart_id", "line_number", "load_id", "product_id", "category", "brand", "list_price", "price", "quantity", "discounted_total",
        "user_id", "user_city", "user_country")
