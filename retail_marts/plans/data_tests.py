"""The 39 declared data tests of the models.

21 not-null, 10 unique and 8 relationship tests. All of them are read from one table: how
many rows of each model hold each value of each tested column. So every model is read once,
however many tests it has, and a value held by very many rows is counted before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (model, columns) that must never be NULL.
NOT_NULL_TESTS = [
    ("stg_products", ["product_id"]),
    ("stg_users", ["user_id", "email"]),
    ("stg_carts", ["cart_id", "user_id"]),
    ("int_cart_items_enriched", ["cart_id", "line_number", "product_id"]),
    ("int_product_sales_summary", ["product_id"]),
    ("int_user_cart_summary", ["user_id"]),
    ("fct_sales", ["cart_id", "line_number", "product_id", "user_id"]),
    ("dim_products", ["product_id"]),
    ("dim_users", ["user_id", "email"]),
    ("mart_product_performance", ["product_id"]),
    ("mart_customer_performance", ["user_id"]),
    ("mart_inventory_risk", ["product_id", "inventory_risk_level"]),
]

# (model, column) whose non-NULL values must be unique.
UNIQUE_TESTS = [
    ("stg_products", "product_id"),
    ("stg_users", "user_id"),
    ("stg_carts", "cart_id"),
    ("int_product_sales_summary", "product_id"),
    ("int_user_cart_summary", "user_id"),
    ("dim_products", "product_id"),
    ("dim_users", "user_id"),
    ("mart_product_performance", "product_id"),
    ("mart_customer_performance", "user_id"),
    ("mart_inventory_risk", "product_id"),
]

# (child model, column, parent model); the parent's column has the same name.
RELATIONSHIP_TESTS = [
    ("stg_carts", "user_id", "stg_users"),
    ("stg_cart_items", "cart_id", "stg_carts"),
    ("stg_cart_items", "product_id", "stg_products"),
    ("int_cart_items_enriched", "cart_id", "stg_carts"),
    ("int_cart_items_enriched", "product_id", "stg_products"),
    ("int_cart_items_enriched", "user_id", "stg_users"),
    ("int_product_sales_summary", "product_id", "stg_products"),
    ("int_user_cart_summary", "user_id", "stg_users"),
]

# (test, model, column, parent model or None).
TESTS = (
    [("not_null", model, column, None) for model, columns in NOT_NULL_TESTS for column in columns]
    + [("unique", model, column, None) for model, column in UNIQUE_TESTS]
    + [("relationships", *test) for test in RELATIONSHIP_TESTS]
)


def _tested_values(models: Mapping[str, DataFrame], tests: Iterable[tuple]) -> DataFrame:
    """``column_name``, ``value`` and, in a column for each model, how many of its rows hold the value.

    Where a column is only tested for NULLs, 0 stands for all its other values.
    """
    columns: dict[str, dict[str, bool]] = {}
    for test, model, column, parent in tests:
        by_value = columns.setdefault(model, {})
        by_value[column] = by_value.get(column, False) or test != "not_null"
        if parent is not None:
            columns.setdefault(parent, {})[column] = True

    def values(model: str) -> DataFrame:
        cells = [
            F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("long") if by_value else F.when(F.col(c).isNotNull(), F.lit(0).cast("long"))).alias("value"))
            for c, by_value in columns[model].items()]
        return models[model].select(F.inline(F.array(*cells))).withColumn("model", F.lit(model))

    rows = reduce(DataFrame.unionByName, map(values, columns))
    return rows.groupBy("column_name", "value").agg(*[F.count_if(F.col("model") == m).alias(m) for m in columns])


def _failures(test: str, model: str, column: str, parent: str | None) -> Column:
    """The failures of one test, from the counted values."""
    tested = F.col("column_name") == column
    if test == "not_null":
        found = F.sum(F.when(tested & F.col("value").isNull(), F.col(model)))
    elif test == "unique":
        found = F.count_if(tested & F.col("value").isNotNull() & (F.col(model) > 1))
    else:
        found = F.sum(F.when(tested & F.col("value").isNotNull() & (F.col(parent) == 0), F.col(model)))
    return F.coalesce(found, F.lit(0)).cast("long")


def _run(models: Mapping[str, DataFrame], tests: list[tuple]) -> DataFrame:
    """One row per test: test, model, column_name, parent_model, failures."""
    results = [
        F.struct(
            F.lit(test).alias("test"), F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.lit(parent).cast("string").alias("parent_model"), _failures(test, model, column, parent).alias("failures"))
        for test, model, column, parent in tests]
    return _tested_values(models, tests).agg(F.array(*results).alias("results")).select(F.inline("results"))


def _only(test: str) -> list[tuple]:
    return [t for t in TESTS if t[0] == test]


def check_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """21 rows: model, column_name, failures (NULL rows)."""
    return _run(models, _only("not_null")).select("model", "column_name", "failures")


def check_unique(models: Mapping[str, DataFrame]) -> DataFrame:
    """10 rows: model, column_name, failures (values found on more than one row)."""
    return _run(models, _only("unique")).select("model", "column_name", "failures")


def check_relationship(models: Mapping[str, DataFrame]) -> DataFrame:
    """8 rows: model, column_name, parent_model, parent_column, failures (orphan rows)."""
    return _run(models, _only("relationships")).select(
        "model", "column_name", "parent_model", F.col("column_name").alias("parent_column"), "failures")


def run_data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """All 39 tests: model, column_name, test, failures, status (pass or fail).

    Lazy: the tests run when the result is computed.
    """
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")
    return _run(models, TESTS).select("model", "column_name", "test", "failures", status)
