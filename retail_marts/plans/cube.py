"""Every subtotal of sales by month, category and country."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = ("month", "category", "country")
_IDS = {"carts": "cart_id", "customers": "user_id", "products": "product_id"}


def _subtotals(cells: DataFrame) -> DataFrame:
    """Each row once for every way to split, with NULL for what it is not split by."""
    ways = F.array(*[F.struct(*[F.lit(on).alias(f"by_{s}") for on, s in zip(way, SPLITS, strict=True)]) for way in product((False, True), repeat=3)])
    rows = cells.select("*", F.inline(ways))
    return rows.withColumns({s: F.when(F.col(f"by_{s}"), F.col(s)) for s in SPLITS})


def sales_cube(sales: DataFrame) -> DataFrame:
    """One row per way to split and combination of values: lines, carts, customers, products, quantity and revenue.

    A cart, customer or product counts once in each subtotal, so these don't add up. Sums and
    distinct ids are first reduced to the finest split; only what is left is repeated for the
    eight ways.
    """
    group = [*(f"by_{s}" for s in SPLITS), *SPLITS]
    lines = sales.withColumns({"month": F.trunc("ingested_at", "month"), "country": F.col("user_country")})
    sums = lines.groupBy(*SPLITS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("total_quantity"),
        F.sum("item_total").alias("gross_revenue"), F.sum("discounted_total").alias("discounted_revenue"))
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).cast("long").alias("id")) for kind, c in _IDS.items()])
    seen = lines.select(*SPLITS, F.inline(ids)).where(F.col("id").isNotNull()).distinct()
    # Dealt out by id, so that the repeated rows are told apart where they are made, without a shuffle.
    # With a number of tasks, as Spark would else join small parts whose repeated rows don't fit in memory.
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = _subtotals(seen.repartition(tasks, "kind", "id")).select(*group, "kind", "id").distinct()
    both = _subtotals(sums).unionByName(once, allowMissingColumns=True)
    return both.groupBy(*group).agg(
        F.sum("lines").alias("lines"), *[F.count_if(F.col("kind") == kind).alias(kind) for kind in _IDS],
        F.sum("total_quantity").alias("total_quantity"),
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("gross_revenue", "discounted_revenue")])
