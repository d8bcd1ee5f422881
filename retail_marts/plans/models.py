"""The staging, intermediate and mart models as DataFrame functions.

Each model takes DataFrames and returns a DataFrame; nothing here touches
storage. By default the models follow the documented meaning of the star schema.
``as_written=True`` reproduces the original SQL literally, slips included:

* lines are matched to users by line number instead of through their cart;
* the customer summary is split by each cart's item count;
* the product summary is split by the day its lines were loaded;
* a missing comma stores the user's raw document under ``ingested_at``;
* the category product count is a plain line count;
* several output columns carry misspelt or misleading names.

Plans aggregate before they join (dimension keys are unique, so the result is
the same), which shrinks every join to one row per key. No join here is forced
to broadcast: carts, users and products all grow with the data, so Spark and
adaptive execution pick broadcast or sort-merge from measured sizes (``plans.build``
marks a catalogue that is small enough beforehand) and split
skewed partitions (the demo user, the best-selling product) at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions import columns as C


# -- staging -------------------------------------------------------------------

def stg_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        "product_id", F.col("title").alias("product_title"), "description", "category",
        "price", "discount_percentage", "rating", "stock", "brand", "sku", "weight",
        "raw_json", "ingested_at",
    )


def stg_users(raw_users: DataFrame, as_written: bool = False) -> DataFrame:
    base = [
        "user_id", "first_name", C.full_name("first_name", "last_name").alias("full_name"),
        "maiden_name", "age", "gender", "email", "phone", "username", "birth_date",
        "image_url", "address_city", "address_state", "address_country", "company_name",
    ]
    if as_written:
        return raw_users.select(*base, F.col("raw_json").alias("ingested_at"))
    return raw_users.select(*base, "raw_json", "ingested_at")


def stg_carts(raw_carts: DataFrame) -> DataFrame:
    return raw_carts.select(
        "cart_id", "user_id", "total", "discounted_total", "total_products", "total_quantity",
        "raw_json", "ingested_at",
    )


def stg_cart_items(raw_cart_items: DataFrame) -> DataFrame:
    return raw_cart_items.select(
        "cart_id", "line_number", "product_id", "title", "price", "quantity", "total",
        "discount_percentage", "discounted_total", "thumbnail", "ingested_at",
    )


# -- intermediate ------------------------------------------------------------------

def int_cart_items_enriched(
    items: DataFrame, products: DataFrame, carts: DataFrame, users: DataFrame,
    as_written: bool = False,
) -> DataFrame:
    """One row per cart line with the product's brand and category and the buyer's location."""
    lines = items.select(
        "cart_id", "line_number", "product_id",
        F.col("title").alias("product_title"), "price", "quantity",
        F.col("total").alias("item_total"), "discount_percentage", "discounted_total",
        "ingested_at",
    )
    product_attrs = products.select("product_id", "brand", "category")
    user_attrs = users.select(
        F.col("user_id").alias("buyer_id"), "address_city", "address_country")
    if as_written:
        with_product = lines.join(product_attrs, "product_id", "left")
        # The original joins users on the line's position; the cart is not used.
        enriched = with_product.join(
            user_attrs, with_product["line_number"] == user_attrs["buyer_id"], "left")
    else:
        # The buyer is attached to each cart first, then carts to lines on the
        # unique cart id, so a customer who owns many carts skews only the
        # smaller cart-to-user join, never the line join.
        cart_users = carts.select("cart_id", F.col("user_id").alias("cart_user_id"))
        buyers = cart_users.join(
            user_attrs, cart_users["cart_user_id"] == user_attrs["buyer_id"], "left")
        with_buyer = lines.join(
            buyers.select("cart_id", "buyer_id", "address_city", "address_country"), "cart_id", "left")
        enriched = with_buyer.join(product_attrs, "product_id", "left")
    return enriched.select(
        "cart_id", "line_number", F.col("buyer_id").alias("user_id"), "product_id",
        "product_title", "brand", "price", "quantity", "item_total", "discount_percentage",
        "discounted_total", F.col("address_city").alias("user_city"), "category",
        "address_city", "address_country", "ingested_at",
    )


def _line_measures():
    return [
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("total").alias("gross_revenue"),
        F.sum("discounted_total").alias("discounted_revenue"),
        C.mean_half_away("discount_percentage").cast("decimal(5,2)").alias("average_discount_percentage"),
    ]


def int_product_sales_summary(
    products: DataFrame, items: DataFrame, as_written: bool = False
) -> DataFrame:
    """Per product: units sold, revenue and mean line discount; unsold products keep NULLs."""
    attrs = products.select(
        "product_id", "product_title", "category", "brand", "price", "sku", "rating",
        F.col("stock").alias("current_stock"),
    )
    if as_written:
        per_day = items.groupBy("product_id", F.to_date("ingested_at").alias("ingested_at")).agg(
            *_line_measures())
        joined = attrs.join(per_day, "product_id", "left")
        return joined.select(
            "product_id", "product_title", "category", "brand", "price", "sku", "rating",
            "current_stock", F.col("total_quantity_sold").alias("discounted_total_sold"),
            "gross_revenue", "discounted_revenue",
            F.col("average_discount_percentage").alias("average_discounted_percentage"),
            "ingested_at",
        )
    per_product = items.groupBy("product_id").agg(
        *_line_measures(), F.to_date(F.max("ingested_at")).alias("ingested_at"))
    joined = attrs.join(per_product, "product_id", "left")
    return joined.select(
        "product_id", "product_title", "category", "brand", "price", "sku", "rating",
        "current_stock", "total_quantity_sold", "gross_revenue", "discounted_revenue",
        "average_discount_percentage", "ingested_at",
    )


def int_user_cart_summary(users: DataFrame, carts: DataFrame, as_written: bool = False) -> DataFrame:
    """Per customer: carts, items, spend and mean cart value; customers without carts kept."""
    attrs = users.select("user_id", "full_name", "email", "address_city", "address_country", "ingested_at")
    group = ["user_id", "total_quantity"] if as_written else ["user_id"]
    measures = [
        F.count("cart_id").alias("number_of_carts"),
        F.sum("total").alias("gross_revenue"),
        F.sum("discounted_total").alias("discounted_revenue"),
    ]
    if not as_written:
        measures.insert(1, F.sum("total_quantity").alias("total_quantity"))
    per_user = carts.where(F.col("user_id").isNotNull()).groupBy(*group).agg(*measures)
    joined = attrs.join(per_user, "user_id", "left")
    carts_n = F.coalesce(F.col("number_of_carts"), F.lit(0)).cast("long")
    average = C.round_half_away_ratio(F.col("discounted_revenue"), carts_n).cast("decimal(22,2)")
    revenue_name = "discounted_revenu" if as_written else "discounted_revenue"
    return joined.select(
        "user_id", "full_name", "email", "address_city", "address_country",
        carts_n.alias("number_of_carts"), "total_quantity", "gross_revenue",
        F.col("discounted_revenue").alias(revenue_name),
        average.alias("average_cart_value"), "ingested_at",
    )


# -- marts -------------------------------------------------------------------------

def dim_products(stg: DataFrame) -> DataFrame:
    return stg.select(
        "product_id", "product_title", "description", "category", "brand", "sku", "price",
        "discount_percentage", "rating", "stock", "weight", "ingested_at",
    )


def dim_users(stg: DataFrame) -> DataFrame:
    return stg.select(
        "user_id", "first_name", "full_name", "age", "gender", "email", "phone", "username",
        "birth_date", "address_city", "address_state", "address_country", "company_name",
        "ingested_at",
    )


def fct_sales(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "cart_id", "line_number", "user_id", "product_id", "product_title", "category",
        "brand", "price", "quantity", "item_total", "discount_percentage", "discounted_total",
        "user_city", F.col("address_country").alias("user_country"), "ingested_at",
    )


def mart_product_performance(summary: DataFrame, as_written: bool = False) -> DataFrame:
    head = ["product_id", "product_title", "category", "brand", "price", "sku", "rating", "current_stock"]
    if as_written:
        return summary.select(
            *head, F.col("discounted_total_sold").alias("total_quantity_sold"),
            "gross_revenue", "discounted_revenue", "average_discounted_percentage")
    return summary.select(
        *head, "total_quantity_sold", "gross_revenue", "discounted_revenue",
        "average_discount_percentage")


def mart_customer_performance(summary: DataFrame, as_written: bool = False) -> DataFrame:
    revenue_name = "discounted_revenu" if as_written else "discounted_revenue"
    return summary.select(
        "user_id", "full_name", "email", "address_city", "address_country", "number_of_carts",
        "total_quantity", "gross_revenue", revenue_name, "average_cart_value",
    )


def mart_category_performance(sales: DataFrame, as_written: bool = False) -> DataFrame:
    """Per category sold: units, revenue, mean discount, products and lines."""
    products = F.count("product_id") if as_written else F.count_distinct("product_id")
    return sales.groupBy("category").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("item_total").alias("gross_revenue"),
        F.sum("discounted_total").alias("discounted_revenue"),
        C.mean_half_away("discount_percentage").cast("decimal(5,2)").alias("average_discount_percentage"),
        products.alias("number_of_product"),
        F.count(F.lit(1)).alias("number_of_cart_lines"),
    )


def mart_inventory_risk(performance: DataFrame) -> DataFrame:
    """High risk when stock is below the product's own units sold; medium when below the
    mean units sold over products that sold; otherwise low.

    The mean is a scalar subquery (two sums, no whole-table window and no join),
    compared exactly as ``stock * count < sum`` in whole numbers.
    """
    sold = F.col("total_quantity_sold")
    total_sold = performance.select(F.sum(sold).cast("decimal(38,0)")).scalar()
    n_sold = performance.select(F.count(sold).cast("decimal(38,0)")).scalar()
    stock = F.col("current_stock")
    below_mean = (stock.cast("decimal(38,0)") * n_sold) < total_sold
    level = (
        F.when(stock < sold, F.lit("high_risk"))
        .when(below_mean & (n_sold > 0), F.lit("medium_risk"))
        .otherwise(F.lit("low_risk"))
    )
    return performance.select(
        "product_id", "product_title", "category", "brand", "current_stock",
        "total_quantity_sold", "gross_revenue", "rating", level.alias("inventory_risk_level"),
    )
