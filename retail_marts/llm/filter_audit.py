"""How the filters of a corpus work together: what each one removes at each place of each order.

Which filters have run is a state, a set of filters; running one more is an edge to a larger
set. An edge removes the documents that fail its filter and none before it, whatever the order
of those before. Counting forwards the orders that reach each state, and backwards those that
lead from it to the end, gives the number of orders that pass along each edge: the weights for
a filter's total over all orders (its Shapley value times their number). The removals of every
single order are read from the same edges.

Texts are read once and only measured. Counts by set of failed filters are all that is kept of
them, so the work on states and orders doesn't grow with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEW_WORDS = 100  # A: fewer words than this
DISTINCT = 80  # B: less than this percentage of the words are distinct
CAPITALS = 10  # C: more than this percentage of the characters are A-Z
SIGNS = b"#$%&*|"  # D: any of these
FILTERS = "ABCDE"  # E: another document with a smaller id has the same text
REPEATED = 1 << FILTERS.index("E")
PIECE = 1 << 20
_CAPITALS, _FOLLOWING = bytes(range(65, 91)), bytes(range(128, 192))  # A-Z; bytes that don't begin a character


def failed_alone(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as bits in the order of ``FILTERS``."""
    n_words, distinct, at = 0, set(), 0
    while at < len(text):  # long texts in pieces, cut at blanks
        end = text.find(b" ", at + PIECE)
        words = text[at : end if end >= 0 else len(text)].split()
        n_words += len(words)
        distinct.update(words)
        at = end if end >= 0 else len(text)
    n_capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _FOLLOWING))
    failed = (
        n_words < FEW_WORDS,
        100 * len(distinct) < DISTINCT * n_words,
        100 * n_capitals > CAPITALS * characters,
        len(text.translate(None, SIGNS)) < len(text),
    )
    return sum(1 << n for n, yes in enumerate(failed) if yes)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch["text"]]
        digest = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        failed = pa.array([failed_alone(t) for t in texts], pa.int32())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], digest, failed], ["doc_id", "part", "digest", "failed"])


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents by part and set of failed filters: part, failed, n, good, toxic.

    Of rows with equal texts, the one with the smallest id passes filter E and all others fail it,
    also those that share that id; a row without an id counts as the last. Null texts are empty,
    a null part is the empty string, and documents without a label are neither good nor toxic.
    """
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), part, F.col(text_col).cast("binary").alias("text"))
    measured = texts.mapInArrow(_measured, "doc_id long, part string, digest binary, failed int")
    marks = [F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*marks)
    rows = measured.join(labelled, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")})
    # Copies of a text are counted before they meet, so a text that fills the corpus is no large group.
    alike = rows.groupBy("digest", "failed", "part", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    original = F.when(place == 1, 1).otherwise(0).alias("original")
    split = F.array(
        F.struct(F.col("failed").alias("failed"), F.col("original").cast("long").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(REPEATED)).alias("failed"), (F.col("n") - F.col("original")).alias("n")),
    )
    counted = alike.select("*", original).select("part", "good", "toxic", F.inline(split))
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def edge_orders(filters: int) -> dict[tuple[int, int], int]:
    """For each edge (state, filter as a bit) of the subsets of ``filters`` filters, the number of orders that pass along it."""
    full = (1 << filters) - 1
    bits = [1 << n for n in range(filters)]
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):  # smaller sets have smaller numbers
        reaching[state] = sum(reaching[state ^ b] for b in bits if state & b)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | b] for b in bits if not state & b)
    return {(s, b): reaching[s] * leaving[s | b] for s in range(full + 1) for b in bits if not s & b}


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, from counts by part and set of failed filters.

    Documents kept after the step; removed by it; redundant, which its filter would remove but an
    earlier one has; unique_fails, which fail its filter alone; good_lost and toxic_lost, removed
    by it and so labelled; shapley, what its filter removes summed over all orders. Parts without
    such documents have zeros; without documents there are no parts. The number of orders is the
    factorial of the number of filters, so it suits few filters.
    """
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(b).alias("bit"), F.lit(n).alias("orders")) for (s, b), n in edge_orders(len(filters)).items()])
    failed, state, bit = F.col("failed"), F.col("state"), F.col("bit")
    fails, before = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(state) != 0

    def total(n: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(n)).otherwise(0))

    passed = counts.select("*", F.inline(edges)).groupBy("part", "state", "bit", "orders").agg(
        total("n", ~fails & ~before).alias("kept"),
        total("n", fails & ~before).alias("removed"),
        total("n", fails & before).alias("redundant"),
        total("n", failed == bit).alias("unique_fails"),
        total("good", fails & ~before).alias("good_lost"),
        total("toxic", fails & ~before).alias("toxic_lost"),
    )
    passed = passed.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")))
    steps = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, n in enumerate(order, 1):
            steps.append(("".join(filters[m] for m in order), step, state, 1 << n))
            state |= 1 << n
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return passed.join(F.broadcast(orders), ["state", "bit"]).select(  # 600 rows for five filters
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
