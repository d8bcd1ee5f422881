"""As-of lookup: what held for a key after a given load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(asked: DataFrame, versions: DataFrame, key: str, order: str, rank: str, values: list[str]) -> DataFrame:
    """For each distinct (``key``, ``order``) of ``asked``, the ``values`` of the best version up to there.

    The best version has the highest ``rank``. A key whose first versions come later takes the best
    of those that come first. Keys without versions are left out. ``versions`` and questions are
    first reduced to one row per key and order, so a key asked for by very many rows is no larger
    than the number of loads.
    """
    best = versions.groupBy(key, order).agg(F.max(F.struct(F.col(rank).alias("rank"), F.struct(*values).alias("row"))).alias("version"))
    questions = asked.select(key, order).distinct().withColumn("version", F.lit(None).cast(best.schema["version"].dataType))
    rows = best.withColumn("asked", F.lit(False)).unionByName(questions.withColumn("asked", F.lit(True)))
    up_to_here = F.max("version").over(Window.partitionBy(key).orderBy(order))
    first = F.min(F.when(~F.col("asked"), F.struct(order, "version"))).over(Window.partitionBy(key))
    found = rows.withColumn("found", F.coalesce(up_to_here, first["version"])["row"])
    return found.where(F.col("asked") & F.col("found").isNotNull()).select(key, order, "found.*")
