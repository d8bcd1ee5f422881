"""Readers of the landed feed tables, always with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retail_marts import schemas


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` (``product_feed``, ``cart_feed``, ...) from ``folder``."""
    schema = schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The four landed feeds a refresh reads."""

    products: DataFrame
    carts: DataFrame
    users: DataFrame
    manifests: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Feeds:
        return cls(
            products=read_feed(spark, folder, "product_feed"),
            carts=read_feed(spark, folder, "cart_feed"),
            users=read_feed(spark, folder, "user_feed"),
            manifests=read_feed(spark, folder, "user_manifests"),
        )
