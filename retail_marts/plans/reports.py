"""Reports on the marts, the raw tables and the audit log.

Rankings use Spark's top-k (``orderBy().limit()`` becomes a per-partition
top-k and a merge of k rows per partition), and ranks are numbered over those k
rows only. Whole-table totals are scalar subqueries, never joins.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.checks import accepted_values_failures, union_all

ACCEPTED_STATUSES = ["SUCCESS", "FAILED"]
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
# The monthly schedule plus slack, in hours.
DEFAULT_MAX_AGE_HOURS = 840


def _top(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # k rows at most: numbering them in one partition is bounded by k.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def top_products(performance: DataFrame, k: int = 10) -> DataFrame:
    return _top(
        performance, k,
        [F.desc_nulls_last("discounted_revenue"), F.asc_nulls_last("product_id")],
        ["product_id", "product_title", "category", "discounted_revenue", "total_quantity_sold"],
    )


def top_categories(categories: DataFrame, k: int = 10) -> DataFrame:
    return _top(
        categories, k,
        [F.desc_nulls_last("discounted_revenue"), F.asc_nulls_last("category")],
        ["category", "discounted_revenue", "total_quantity_sold", "number_of_cart_lines"],
    )


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    return _top(
        customers, k,
        [F.desc_nulls_last("discounted_revenue"), F.asc_nulls_last("user_id")],
        ["user_id", "full_name", "discounted_revenue", "number_of_carts"],
    )


def products_at_risk(risk: DataFrame) -> DataFrame:
    return risk.where(F.col("inventory_risk_level").isin("high_risk", "medium_risk"))


def processed_volume(raw_carts: DataFrame, raw_cart_items: DataFrame) -> DataFrame:
    """One row: stored carts and stored cart lines."""
    lines = raw_cart_items.select(F.count(F.lit(1))).scalar()
    return raw_carts.agg(F.count(F.lit(1)).alias("number_of_carts")).select(
        "number_of_carts", lines.alias("number_of_cart_lines"))


def sales_by_location(sales: DataFrame) -> DataFrame:
    return sales.groupBy("user_country", "user_city").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("cart_id").alias("carts"),
        F.count_distinct("user_id").alias("customers"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("item_total").alias("gross_revenue"),
        F.sum("discounted_total").alias("discounted_revenue"),
    )


def brand_performance(performance: DataFrame) -> DataFrame:
    return performance.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("total_quantity_sold").alias("products_sold"),
        F.sum("total_quantity_sold").alias("total_quantity_sold"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("discounted_revenue").alias("discounted_revenue"),
    )


def category_revenue_share(categories: DataFrame) -> DataFrame:
    total = categories.select(F.sum("discounted_revenue")).scalar()
    share = F.when(total != 0, F.col("discounted_revenue").cast("double") / total.cast("double"))
    return categories.select("category", "discounted_revenue", share.alias("revenue_share"))


def cart_size_distribution(raw_carts: DataFrame, raw_cart_items: DataFrame) -> DataFrame:
    per_cart = raw_cart_items.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("qty"))
    carts = raw_carts.select("cart_id", "discounted_total").join(per_cart, "cart_id", "left")
    return carts.groupBy(F.coalesce("n_lines", F.lit(0)).cast("long").alias("lines")).agg(
        F.count(F.lit(1)).alias("carts"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("quantity"),
        F.sum("discounted_total").alias("discounted_total"),
    )


def repeat_product_lines(raw_cart_items: DataFrame) -> DataFrame:
    grouped = raw_cart_items.where(F.col("product_id").isNotNull()).groupBy("cart_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.min("line_number").alias("first_line"),
    )
    return grouped.where(F.col("lines") >= 2)


def reconcile_carts(raw_carts: DataFrame, raw_cart_items: DataFrame) -> DataFrame:
    """Carts whose header figures disagree with their stored lines."""
    lines = raw_cart_items.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("line_quantity"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("line_total"),
        F.coalesce(F.sum("discounted_total"), F.lit(0)).cast("decimal(22,2)").alias("line_discounted_total"),
    )
    headers = raw_carts.select("cart_id", "total_products", "total_quantity", "total", "discounted_total")
    joined = headers.join(lines, "cart_id", "full_outer").select(
        "cart_id", "total_products", "total_quantity", "total", "discounted_total",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("line_quantity", F.lit(0)).cast("long").alias("line_quantity"),
        F.coalesce("line_total", F.lit(0)).cast("decimal(22,2)").alias("line_total"),
        F.coalesce("line_discounted_total", F.lit(0)).cast("decimal(22,2)").alias("line_discounted_total"),
    )

    def differs(header: str, line: str) -> Column:
        return ~F.col(header).eqNullSafe(F.col(line))

    mismatch = (
        differs("total_products", "line_count") | differs("total_quantity", "line_quantity")
        | differs("total", "line_total") | differs("discounted_total", "line_discounted_total")
    )
    return joined.where(mismatch).select(
        "cart_id", "total_products", "line_count", "total_quantity", "line_quantity",
        "total", "line_total", "discounted_total", "line_discounted_total",
    )


def orphan_cart_lines(
    raw_products: DataFrame, raw_carts: DataFrame, raw_cart_items: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Stored lines that cannot be attributed to a known product or customer, with the reason."""
    known_products = raw_products.select("product_id", F.lit(True).alias("product_known"))
    known_users = raw_users.select(F.col("user_id").alias("cart_user"), F.lit(True).alias("user_known"))
    carts = raw_carts.select("cart_id", F.col("user_id").alias("cart_user"), F.lit(True).alias("has_header"))
    lines = (
        raw_cart_items.select("cart_id", "line_number", "product_id")
        .join(known_products, "product_id", "left")
        .join(carts, "cart_id", "left")
        .join(known_users, "cart_user", "left")
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("product_id").isNotNull() & F.col("product_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("product_id").isNull(), F.lit("missing_product")),
        F.when(F.col("has_header").isNull() | F.col("cart_user").isNull() | F.col("user_known").isNull(),
               F.lit("unknown_user")),
    ))
    return lines.select(
        "cart_id", "line_number", "product_id", F.col("cart_user").alias("user_id"),
        F.explode(reasons).alias("reason"),
    )


# -- audit log reports -----------------------------------------------------------

def load_health(log: DataFrame) -> DataFrame:
    """Attempts, failures and latest status per source and target table."""
    success = F.col("status") == "SUCCESS"
    latest = F.struct("started_at", "log_id")
    return log.groupBy("source_name", "target_table").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.count_if(success).alias("successes"),
        F.coalesce(F.sum(F.when(success, F.col("rows_loaded"))), F.lit(0)).cast("long").alias("rows_loaded"),
        F.max_by("status", latest).alias("latest_status"),
        F.max("started_at").alias("latest_started_at"),
        F.max(F.when(success, F.col("finished_at"))).alias("last_success_at"),
    )


def freshness_check(
    log: DataFrame, as_of: datetime = DEFAULT_AS_OF, max_age_hours: float = DEFAULT_MAX_AGE_HOURS
) -> DataFrame:
    """Per target table: last successful load by ``as_of``, hours since, and staleness."""
    as_of_col = F.lit(as_of).cast("timestamp")
    usable = (F.col("status") == "SUCCESS") & (F.col("finished_at") <= as_of_col)
    per_table = log.groupBy("target_table").agg(
        F.max(F.when(usable, F.col("finished_at"))).alias("last_success_at"))
    hours = (F.unix_micros(as_of_col) - F.unix_micros("last_success_at")).cast("double") / 3.6e9
    return per_table.select(
        "target_table", "last_success_at", hours.alias("hours_since"),
        (F.col("last_success_at").isNull() | (hours > F.lit(float(max_age_hours)))).alias("stale"),
    )


def freshness_by_feed(
    products: DataFrame, carts: DataFrame, users: DataFrame, manifests: DataFrame,
    as_of: datetime = DEFAULT_AS_OF, max_age_hours: float = DEFAULT_MAX_AGE_HOURS,
) -> DataFrame:
    """Per landed feed: time of its latest record by ``as_of``, hours since, and staleness.

    Records of rejected loads count, since they have arrived. This tells a feed that stopped
    from a load that failed. Customer records have the time of their snapshot.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    snapshots = manifests.join(users.select("envelope_id"), "envelope_id", "left_semi")
    times = {"product_feed": products.select("fetched_at"), "cart_feed": carts.select("fetched_at"), "user_feed": snapshots.select("extracted_at")}
    latest = union_all([
        df.toDF("at").where(F.col("at") <= as_of_col).agg(F.max("at").alias("latest_at")).select(F.lit(feed).alias("feed"), "latest_at")
        for feed, df in times.items()])
    hours = (F.unix_micros(as_of_col) - F.unix_micros("latest_at")).cast("double") / 3.6e9
    return latest.select(
        "feed", "latest_at", hours.alias("hours_since"),
        (F.col("latest_at").isNull() | (hours > F.lit(float(max_age_hours)))).alias("stale"))


def check_accepted_values(log: DataFrame) -> DataFrame:
    return accepted_values_failures(log, "status", ACCEPTED_STATUSES)


# -- feed reports ------------------------------------------------------------------

def _duplicates(feed: DataFrame, name: str, unit: str, ignore: list[str]) -> DataFrame:
    content = [c for c in feed.columns if c not in ignore]
    grouped = feed.groupBy(F.col(unit).alias("unit_id"), F.col("id").alias("record_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*content)).alias("versions"),
    )
    return grouped.where(F.col("copies") > 1).select(
        F.lit(name).alias("feed"), "unit_id", "record_id", "copies", "versions")


def feed_duplicates(products: DataFrame, carts: DataFrame, users: DataFrame) -> DataFrame:
    """Records delivered more than once within one load or envelope. Passwords are compared by their digests."""
    users = users.withColumn("password", F.sha2("password", 256))
    return union_all([
        _duplicates(products, "product_feed", "load_id", ["seq", "fetched_at"]),
        _duplicates(carts, "cart_feed", "load_id", ["seq", "fetched_at"]),
        _duplicates(users, "user_feed", "envelope_id", ["seq"]),
    ])


# -- approximate reach and distribution ------------------------------------------

# log2 of the HLL sketch size: 2^14 buckets, a relative standard error near 0.8%,
# so a 5% bound holds at over six standard errors. Small counts are kept as an
# exact list of hashes inside the sketch.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
CART_VALUE_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(column: str | Column) -> Column:
    """Estimated number of distinct non-NULL values; mergeable HLL sketch, 0 when none."""
    return F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column) if isinstance(column, str) else column, HLL_LG_K)), F.lit(0)
    ).cast("long")


def approx_distinct_buyers_per_product(sales: DataFrame) -> DataFrame:
    """Per sold product: exact line count and an estimate of distinct buyers."""
    return sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), approx_distinct("user_id").alias("buyers"))


def approx_category_buyers(sales: DataFrame) -> DataFrame:
    """Per category: exact line count, estimated distinct buyers and carts."""
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("user_id").alias("buyers"),
        approx_distinct("cart_id").alias("carts"),
    )


def approx_cart_value_quantiles(raw_carts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of discounted cart value; values from the data."""
    values = raw_carts.agg(
        F.percentile_approx("discounted_total", list(CART_VALUE_QUANTILES), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(
        F.array(*[F.lit(q) for q in CART_VALUE_QUANTILES]).alias("quantile"),
        F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("decimal(12,2)")] * len(CART_VALUE_QUANTILES)))
        .alias("value"),
    )
    return values.select(F.explode(pairs).alias("q")).select(
        F.col("q.quantile").cast("double").alias("quantile"),
        F.col("q.value").cast("decimal(12,2)").alias("value"),
    )


# -- baskets -------------------------------------------------------------------------

def also_bought(raw_cart_items: DataFrame, k: int = 5) -> DataFrame:
    """Per product, the ``k`` other products found in most of its carts.

    Each cart gives its pairs once, and pairs are counted before they are shuffled. A product sold
    in very many carts has a row per partner by then, of which each task passes on ``k``.
    """
    baskets = raw_cart_items.where(F.col("product_id").isNotNull()).groupBy("cart_id").agg(F.collect_set("product_id").alias("products"))
    first = baskets.select("products", F.explode("products").alias("product_id"))
    later = F.filter("products", lambda other: other > F.col("product_id"))
    pairs = first.select("product_id", F.explode(later).alias("other_product_id")).groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("shared_carts"))
    both = F.array(F.struct(F.col("product_id").alias("a"), F.col("other_product_id").alias("b")),
                   F.struct(F.col("other_product_id").alias("a"), F.col("product_id").alias("b")))
    sides = pairs.select("shared_carts", F.inline(both))
    best = Window.partitionBy("a").orderBy(F.desc("shared_carts"), "b")
    top = sides.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    carts = first.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    return top.join(carts, F.col("a") == F.col("product_id")).select(
        "product_id", "position", F.col("b").alias("other_product_id"), "shared_carts", (F.col("shared_carts") / F.col("carts")).alias("share"))
