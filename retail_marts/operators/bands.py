"""Cut a whole table into equal bands by a measure, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 200  # the values are ranked in so many parts


def band_starts(rows: DataFrame, measure: Column, bands: int) -> dict[int, object]:
    """The lowest value of every band from 2 on that has rows.

    A row's band is 1 plus the whole part of ``bands * b / n``, where ``b`` of the ``n`` rows have a
    lower value. Equal values share a band, and NULL is lower than any value. Equal values are
    counted first, so a common one is a single row; borders from approximate percentiles then deal
    the values to parts, which changes no result.
    """
    counted = rows.groupBy(measure.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    borders = counted.agg(F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)])).first()[0]
    if borders is None:
        return {}
    part = F.size(F.filter(F.lit(sorted(set(borders))), lambda border: border < F.col("value")))
    values = counted.withColumn("part", F.when(F.col("value").isNull(), -1).otherwise(part))
    # One row per part.
    parts = values.groupBy("part").agg(F.sum("n").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", earlier.alias("earlier"), F.sum("size").over(Window.partitionBy(F.lit(1))).alias("all"))
    lower = F.col("earlier") + F.sum("n").over(Window.partitionBy("part").orderBy("value")) - F.col("n")
    band = (1 + F.floor(bands * lower / F.col("all"))).cast("int")
    found = values.join(F.broadcast(parts), "part").select("value", band.alias("band"))
    return {r["band"]: r["start"] for r in found.where("band > 1").groupBy("band").agg(F.min("value").alias("start")).collect()}


def band(measure: Column, starts: dict[int, object]) -> Column:
    """The band of ``measure``, by the values at which bands start."""
    reached = [F.when(measure >= F.lit(start), n) for n, start in starts.items()]
    return F.greatest(F.lit(1), F.lit(1), *reached).cast("int")
