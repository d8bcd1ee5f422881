"""Stored intermediate tables, Arrow output and connected components.

Every intermediate result that is read more than once is written as Parquet to
the folder shared by all executors, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts import session

NULL_ID = 2**63 - 1
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str = "corpus") -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back from there.

    The shuffle files of the write are dropped with it, so a job of many steps needs the
    disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = f"{session.new_storage_root(spark, label)}/{label}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ordered_id(column: str) -> F.Column:
    """The id as a sort key; rows without an id come after all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def batches_of(columns: dict, rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Cut equally long numpy or Arrow columns into record batches of bounded size."""
    table = pa.table(columns)
    yield from table.to_batches(max_chunksize=rows)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a long, b long): columns node, component.

    ``component`` is the smallest node reachable. Alternates two local rewrites
    until nothing changes: every node hands its smallest neighbour first to its
    larger neighbours, then to itself and its smaller ones. A chain of n nodes takes
    about log n rounds. Minima are combined before the shuffle and joined back, so a
    node with very many links is spread over tasks. Links with a null end are ignored.
    """
    edges = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hooked = large.join(least, "a")
        small = hooked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        small = stored(small.where("a != b").distinct(), "links")
        if _same(edges, small):
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = small


def _same(left: DataFrame, right: DataFrame) -> bool:
    digest = [F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)), F.coalesce(F.bit_xor(F.hash("b", "a")), F.lit(0))]
    return left.agg(*digest).first() == right.agg(*digest).first()
