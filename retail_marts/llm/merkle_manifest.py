"""A hash tree over a data set: one root that changes with any document, and a proof for each.

Documents are leaves, in one tree per part (a language, say), ordered by id; the parts' roots
are the leaves of a last tree. Eight neighbours make one node above them.

Each builder takes an aligned run of 4,096 leaves and writes its nodes to a log in the order
in which they complete: a node comes right behind all that lies below it. So the place of any
node follows from the sizes of the complete subtrees before it, and the siblings that a proof
needs are read from the log by their places, without a search. The roots of the builders' runs
are the leaves of the next log, until one root is left: two or three rounds for a billion
documents. No builder or proof task holds more than one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.tables import stored

ARITY, LEVELS = 8, 4
RUN = ARITY**LEVELS  # leaves of one builder
DIGEST = 64  # characters
SUBTREES = [(ARITY ** (n + 1) - 1) // (ARITY - 1) for n in range(LEVELS + 1)]  # nodes of a complete subtree by its height
_PATH = "array<struct<run: string, place: int>>"
_LOG = "tree long, block long, size long, nodes string, ids array<long>, copies array<string>"
_LOG_TYPES = pa.schema(
    [("tree", pa.int64()), ("block", pa.int64()), ("size", pa.int64()), ("nodes", pa.string()), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.string()))]
)
_PATHS = f"tree long, at long, subroot string, path {_PATH}"
_PATH_TYPES = pa.schema(
    [("tree", pa.int64()), ("at", pa.int64()), ("subroot", pa.string()), ("path", pa.list_(pa.struct([("run", pa.string()), ("place", pa.int32())])))]
)
_VERDICTS = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it; null is told from empty."""
    fields = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def _node(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(leaves: int) -> int:
    height = 0
    while ARITY**height < leaves:
        height += 1
    return height


def place_in_log(height: int, last: int) -> int:
    """Where a node stands in its log, by its height and its last leaf: behind all subtrees that end before that leaf."""
    place = height
    for size in SUBTREES:
        last, complete = divmod(last, ARITY)
        place += complete * size
    return place


def write_run(leaves: list[str], height: int) -> str:
    """The digests of a run's nodes in the order in which they complete."""
    log, opened = [], [[] for _ in range(height + 1)]
    for n, node in enumerate(leaves, 1):
        log.append(node)
        opened[0].append(node)
        level = 0
        while level < height and (len(opened[level]) == ARITY or n == len(leaves)):
            node = _node("".join(opened[level]))
            opened[level].clear()
            level += 1
            opened[level].append(node)
            log.append(node)
    return "".join(log)


def _run_height(leaves: int, size: int) -> int:
    """A run that is not the whole of its tree goes on to the height of all runs."""
    return LEVELS if size > RUN else _height(leaves)


def sibling_runs(nodes: str, leaves: int, height: int) -> list[list[str]]:
    """For each level, the runs of up to eight neighbours that share a node above."""
    levels = []
    for level in range(height):
        span = ARITY**level
        places = (place_in_log(level, min(at + span, leaves) - 1) * DIGEST for at in range(0, leaves, span))
        found = [nodes[p : p + DIGEST] for p in places]
        levels.append(["".join(found[n : n + ARITY]) for n in range(0, len(found), ARITY)])
    return levels


def _write(group: pa.Table) -> pa.Table:
    group = group.sort_by("at")
    tree, block, size = (group[c][0].as_py() for c in ("tree", "block", "size"))
    nodes = write_run(group["digest"].to_pylist(), _run_height(len(group), size))
    row = {"tree": tree, "block": block, "size": size, "nodes": nodes, "ids": group["id"].to_pylist(), "copies": group["copy"].to_pylist()}
    return pa.Table.from_pylist([row], _LOG_TYPES)


def _logs(leaves: DataFrame) -> list[DataFrame]:
    """The logs from the leaves up to where each tree has one root; a row per builder."""
    logs = []
    while leaves is not None:
        runs = leaves.withColumn("block", F.floor(F.col("at") / RUN)).groupBy("tree", "block")
        log = stored(runs.applyInArrow(_write, _LOG), "log")
        logs.append(log)
        open_trees = log.where(F.col("size") > RUN)
        above = open_trees.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / RUN).alias("size"), F.right("nodes", F.lit(DIGEST)).alias("digest"),
            F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("copy"),
        )
        leaves = None if above.isEmpty() else above
    return logs


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of a run, its siblings up to the run's root and from there on, as ``path``."""
    for batch in batches:
        for row in batch.to_pylist():
            leaves = len(row["ids"])
            levels = sibling_runs(row["nodes"], leaves, _run_height(leaves, row["size"]))
            paths = []
            for n in range(leaves):
                own = [{"run": runs[n // ARITY ** (k + 1)], "place": n // ARITY**k % ARITY} for k, runs in enumerate(levels)]
                paths.append({"tree": row["tree"], "at": row["block"] * RUN + n, "subroot": row["subroot"], "path": own + row["path"]})
            yield pa.RecordBatch.from_pylist(paths, _PATH_TYPES)


def _downwards(logs: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The path from each run of the lowest log to the top; ``roots`` holds those of the trees' roots."""
    found = None
    for level in range(len(logs) - 1, -1, -1):
        ended = roots.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("block"), "subroot", "path")
        found = ended if found is None else ended.unionByName(found)
        if level:
            runs = logs[level].join(found, ["tree", "block"])
            found = runs.mapInArrow(_proofs, _PATHS).withColumnRenamed("at", "block")
    return found


def _verdicts(root: str):
    """Per document of a run: the digest of its siblings, and the root that its copy leads to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes, leaves = row["nodes"], len(row["ids"])
                levels = sibling_runs(nodes, leaves, _run_height(leaves, row["size"]))
                above = [(step["run"], step["place"] * DIGEST) for step in row["path"]]
                own, proofs, folded = [], [], []
                for n, copy in enumerate(row["copies"]):
                    place = place_in_log(0, n) * DIGEST
                    own.append(nodes[place : place + DIGEST])
                    node, siblings = copy or own[-1], []
                    for digests, at in [(runs[n // ARITY ** (k + 1)], n // ARITY**k % ARITY * DIGEST) for k, runs in enumerate(levels)] + above:
                        left, right = digests[:at], digests[at + DIGEST :]
                        siblings += left, right
                        node = _node(left + node + right)
                    proofs.append(_node("".join(siblings)))
                    folded.append(node)
                names = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
                same = [[row["subroot"]] * leaves, [root] * leaves]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(own), *map(pa.array, same), pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])], names
                )

    return run


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in the order, from 0. Tasks sort their own range, so no task sees all rows."""
    in_place = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(in_place.withColumn("row", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumns({"range": F.shiftright("row", 33), "row": F.col("row").bitwiseAND(F.lit((1 << 33) - 1))})
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("range").agg(F.count("row").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "range").withColumn("at", F.col("start") + F.col("row")).drop("range", "row", "start")  # a row per range


def verify_copies(digests: DataFrame) -> DataFrame:
    """Build the tree of a data set and check a copy of each document against it.

    ``digests`` has a row per document: ``id`` (long), ``part``, ``leaf`` (its digest) and ``copy``
    (the digest of the copy to check; null: unchanged). Returns id, leaf, subroot (the root of its
    part), root, proof_sha256 (of its siblings, level by level from the leaf up), folded_root (what
    the copy and the siblings give) and verified. Rows with the same id are ordered by their
    digests, rows without one come first in their part; a null part is a part of its own and the
    first. Without documents the result is empty.
    """
    rows = numbered(stored(digests.select("id", "part", "leaf", "copy"), "leaves"), "part", "id", "leaf")
    parts = rows.groupBy("part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = stored(numbered(parts, "part").select(F.col("part").alias("of"), F.col("at").alias("tree"), "first", "size"), "parts")
    leaves = rows.join(parts, F.col("part").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("first")).alias("at"), "size", F.col("leaf").alias("digest"), "id", "copy"
    )
    logs = _logs(leaves)
    ended = [log.where(F.col("size") <= RUN).select("tree", F.lit(n).alias("level"), F.right("nodes", F.lit(DIGEST)).alias("subroot")) for n, log in enumerate(logs)]
    subroots = ended[0]
    for more in ended[1:]:
        subroots = subroots.unionByName(more)
    no_id, no_copy = F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("copy")
    top = _logs(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(parts.count()).alias("size"), F.col("subroot").alias("digest"), no_id, no_copy))
    last = top[-1].select(F.right("nodes", F.lit(DIGEST))).first()
    root = last[0] if last else ""
    start = subroots.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("tree"), F.lit(len(top) - 1).alias("level"), F.lit("").alias("subroot"), F.array().cast(_PATH).alias("path")
    )
    above = top[0].join(_downwards(top, start), ["tree", "block"]).mapInArrow(_proofs, _PATHS)
    roots = stored(subroots.join(above.select(F.col("at").alias("tree"), "path"), "tree"), "roots")
    runs = logs[0].join(_downwards(logs, roots), ["tree", "block"])
    return runs.mapInArrow(_verdicts(root), _VERDICTS)
