"""Data-quality operators.

Load rules decide whether a whole load may be stored; data tests count
violations in built models. Each test is one aggregate. Tests that compare a
child column with a parent first count the child rows per key, so the join that
follows moves one row per distinct key instead of one per row, and a hot key
(a demo user, a best-selling product) cannot skew it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.functions import columns as C


def _rules(*pairs: tuple[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true (NULL conditions pass)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def _too_long(limits: dict[str, int]) -> Column:
    return _any([F.length(F.col(name)) > limit for name, limit in limits.items()])


def _violations(feed: DataFrame, name: str, unit: str, rules: Column) -> DataFrame:
    """One row per distinct record and rule; records are told apart by all their columns."""
    if "password" in feed.columns:
        feed = feed.withColumn("password", F.sha2("password", 256))
    offending = feed.withColumn("_rules", rules).where(F.size("_rules") > 0).distinct()
    return offending.select(
        F.lit(name).alias("feed"), F.col(unit).alias("unit_id"), "seq",
        F.col("id").alias("record_id"), F.explode("_rules").alias("rule"))


def product_rules() -> Column:
    """Names of the raw-table rules a product record breaks (empty when none)."""
    out_of_range = _any([
        C.does_not_fit("price", C.money("price", 10)),
        C.does_not_fit("discount_percentage", C.money("discount_percentage", 5)),
        C.does_not_fit("rating", C.money("rating", 3)),
        C.does_not_fit("stock", C.checked_int("stock")),
        C.does_not_fit("weight", C.whole_int("weight")),
    ])
    return _rules(
        ("key_null", F.col("id").isNull()),
        ("too_long", _too_long(schemas.PRODUCT_LENGTH_LIMITS)),
        ("out_of_range", out_of_range),
    )


def product_violations(feed: DataFrame) -> DataFrame:
    """Product records that break a raw-table rule: one row per record and rule."""
    return _violations(feed, "product_feed", "load_id", product_rules())


def cart_rules() -> Column:
    """Names of the rules of the header or the line table a cart record breaks."""
    lines = F.coalesce(F.col("products"), F.array())

    def line_overflow(x):
        return (
            C.does_not_fit(x["price"], C.money(x["price"], 12))
            | C.does_not_fit(x["total"], C.money(x["total"], 12))
            | C.does_not_fit(x["discounted_total"], C.money(x["discounted_total"], 12))
            | C.does_not_fit(x["discount_percentage"], C.money(x["discount_percentage"], 5))
            | C.does_not_fit(x["quantity"], C.checked_int(x["quantity"]))
        )

    out_of_range = _any([
        C.does_not_fit("total", C.money("total", 12)),
        C.does_not_fit("discounted_total", C.money("discounted_total", 12)),
        C.does_not_fit("total_products", C.checked_int("total_products")),
        C.does_not_fit("total_quantity", C.checked_int("total_quantity")),
        F.exists(lines, line_overflow),
    ])
    return _rules(
        ("key_null", F.col("id").isNull()),
        ("required_null", F.exists(lines, lambda x: x["id"].isNull())),
        ("out_of_range", out_of_range),
    )


def cart_violations(feed: DataFrame) -> DataFrame:
    """Cart records that break a rule of the header or the line table."""
    return _violations(feed, "cart_feed", "load_id", cart_rules())


def user_rules() -> Column:
    """Names of the raw user table rules a customer record breaks."""
    return _rules(
        ("key_null", F.col("id").isNull()),
        ("too_long", _too_long(schemas.USER_LENGTH_LIMITS)),
        ("bad_date", C.bad_birth_date("birth_date")),
    )


def user_violations(feed: DataFrame) -> DataFrame:
    """Customer records that break a rule of the raw user table."""
    return _violations(feed, "user_feed", "envelope_id", user_rules())


def check_constraints(products: DataFrame, carts: DataFrame, users: DataFrame) -> DataFrame:
    """Every landed record that breaks a raw-table rule, across the three feeds."""
    return (
        product_violations(products)
        .unionByName(cart_violations(carts))
        .unionByName(user_violations(users))
    )


def check_envelope(users: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per snapshot envelope: declared count, records held, and whether they agree."""
    held = users.groupBy("envelope_id").agg(F.count(F.lit(1)).alias("held"))
    declared = manifests.select("envelope_id", F.col("total_users").alias("declared"))
    joined = declared.join(held, "envelope_id", "full_outer")
    held_col = F.coalesce(F.col("held"), F.lit(0)).cast("long")
    return joined.select(
        "envelope_id",
        F.col("declared").cast("long").alias("declared"),
        held_col.alias("held"),
        ((held_col > 0) & F.col("declared").isNotNull()
         & F.coalesce(F.col("declared") == held_col, F.lit(False))).alias("passed"),
    )


# -- data tests on models ------------------------------------------------------

def not_null_failures(model: DataFrame, model_name: str, columns: list[str]) -> DataFrame:
    """One row per column: how many rows of the model have it NULL. One scan per model."""
    counts = model.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(model_name).alias("model"),
        F.expr(f"stack({len(columns)}, {stacked}) as (column_name, failures)"),
    ).select("model", "column_name", F.col("failures").cast("long"))


def unique_failures(model: DataFrame, model_name: str, column: str) -> DataFrame:
    """Number of distinct non-NULL values of ``column`` found on more than one row."""
    repeated = (
        model.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("failures"))
    )
    return repeated.select(
        F.lit(model_name).alias("model"), F.lit(column).alias("column_name"),
        F.col("failures").cast("long"),
    )


def relationship_failures(
    child: DataFrame, model_name: str, column: str,
    parent: DataFrame, parent_name: str, parent_column: str,
) -> DataFrame:
    """Child rows whose non-NULL value appears nowhere in the parent column."""
    per_key = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = per_key.join(parent_keys, column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit(model_name).alias("model"), F.lit(column).alias("column_name"),
        F.lit(parent_name).alias("parent_model"), F.lit(parent_column).alias("parent_column"),
        "failures",
    )


def accepted_values_failures(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is not exactly one of ``accepted``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
