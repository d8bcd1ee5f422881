"""Collapse conversations that were logged again after every turn, then render them.

A chat log that stores the whole conversation at each turn holds every conversation many
times, each a prefix of the next. Each turn gets the hash of all turns up to it; a
conversation whose last hash appears inside a longer one is a prefix of it. An anti-join
keeps those that are not, and of equal ones the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.tables import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _turn_hash(seed: int) -> Column:
    """A hash of a turn's role and text; nulls differ from empty texts."""
    return F.xxhash64(F.lit(seed), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Keep conversations that no longer one begins with, one row each.

    ``turns`` has conv_id, turn, role and text. Returns ``conv_id``, ``n_turns``,
    ``n_collapsed`` (equal conversations with a larger id) and ``rendered`` (all turns
    between markers, in order). Turns are ordered by ``turn`` (nulls first), those of one
    number by their hashes; a turn logged twice in one conversation counts once. A null role
    or text renders as empty. Rows without a conversation id can't be grouped and are left out.

    Only hashes are shuffled to find the conversations that stay; texts are, once, to render them.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", _turn_hash(1).alias("t1"), _turn_hash(2).alias("t2"), "role", "text")
    order = Window.partitionBy("conv_id").orderBy("turn", "t1", "t2")
    placed = rows.select("conv_id", "turn", "t1", "t2").distinct().withColumn("place", F.row_number().over(order))
    # Each turn's hash includes its place, so the XOR of all hashes so far is the prefix's own hash.
    at_place = [F.xxhash64("place", turn_hash).alias(name) for name, turn_hash in (("h1", "t1"), ("h2", "t2"))]
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max("place").over(Window.partitionBy("conv_id"))
    hashed = placed.select("conv_id", "place", *at_place)
    prefixes = hashed.select("conv_id", "place", last.alias("n_turns"), F.bit_xor("h1").over(so_far).alias("h1"), F.bit_xor("h2").over(so_far).alias("h2"))
    prefixes = stored(prefixes, "prefixes")
    key = ["place", "h1", "h2"]
    whole = prefixes.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), (F.count(F.lit(1)) - 1).alias("n_collapsed"))
    inner = prefixes.where("place < n_turns").select(*key).distinct()
    kept = whole.join(inner, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_collapsed")
    line = F.concat(F.lit(OPEN), F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(CLOSE))
    chosen = rows.join(kept, "conv_id").select("conv_id", "n_turns", "n_collapsed", F.struct("turn", "t1", "t2", line.alias("line")).alias("row"))
    texts = chosen.groupBy("conv_id", "n_turns", "n_collapsed").agg(F.sort_array(F.collect_set("row")).alias("lines"))
    return texts.select("conv_id", "n_turns", "n_collapsed", F.array_join(F.col("lines.line"), "").alias("rendered"))
