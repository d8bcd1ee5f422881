"""Keyed upsert: the newest record per key wins, nothing is ever deleted.

Every stored row carries the rank of the record it came from (``_rank``), so an
upsert is a merge that keeps, per key, the row of highest rank among the stored
table and the new batch. The merge is commutative and idempotent: batches may
arrive in any order or twice and the table ends the same, which is what makes
restarts and streaming safe.

One shuffle on the key. The newest row is picked with ``row_number()`` over the
key. By default Spark keeps only the top row per key on the map side before the shuffle,
which sorts the rows there as well. Callers that know how many rows there are pass ``tasks``:
rows are then sorted after the shuffle only, in parts that fit in memory at any size.
First-seen values come from a grouping of their few small columns, joined on the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"
FIRST = "_first"
# Wide rows, such as carts with all their products, that one task sorts in memory.
ROWS_PER_TASK = 100_000


def tasks_for(rows: int, buckets: int) -> int:
    """Tasks for ``rows`` wide rows: a divisor or multiple of ``buckets``, so that each bucket gets few files."""
    wanted = -(-rows // ROWS_PER_TASK)
    if wanted > buckets:
        return -(-wanted // buckets) * buckets
    return next(n for n in range(max(wanted, 1), buckets + 1) if buckets % n == 0)


def latest_per_key(
    rows: DataFrame,
    keys: list[str],
    rank: str = RANK,
    keep_first: dict[str, str] | None = None,
    dealt_by: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per key: every column from the highest-ranked row. Keys must not be NULL.

    ``keep_first`` maps a column to a rank column; that column instead takes its
    value from the row with the lowest such rank (a first-seen load time), and
    the rank column keeps that lowest rank. ``dealt_by``, a part of the keys, brings all
    rows that share it to one task. ``tasks`` is the number of tasks for the rows.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col(rank).desc())

    def deal(df: DataFrame) -> DataFrame:
        if tasks:
            return df.repartition(tasks, *(dealt_by or keys))
        return df.repartition(*dealt_by) if dealt_by else df

    dealt = deal(rows)
    newest = dealt.withColumn("_position", F.row_number().over(newest_first)).where(F.col("_position") == 1)
    for column, first_rank in (keep_first or {}).items():
        seen = deal(rows.select(*keys, first_rank, column)) if tasks else rows
        first = seen.groupBy(*keys).agg(F.min(F.struct(F.col(first_rank).alias("rank"), F.col(column).alias("value"))).alias("_first_seen"))
        newest = newest.join(first, keys).withColumns({column: F.col("_first_seen.value"), first_rank: F.col("_first_seen.rank")})
    return newest.select(*rows.columns)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: list[str],
    rank: str = RANK,
    keep_first: dict[str, str] | None = None,
    dealt_by: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``; rows of higher rank replace lower ones."""
    rows = batch if target is None else target.unionByName(batch)
    return latest_per_key(rows, keys, rank, keep_first, dealt_by, tasks)
