"""Similarity join of embeddings in epsilon grid order.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other, and so do
their projections. All vectors are sorted by the grid cells, that wide, of their leading
principal components, and the sorted sequence is cut into intervals. Two intervals are
joined by halving them again and again and leaving every pair of halves whose boxes are
too far apart; what remains is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.tables import batches_of, components, ordered_id, partitions, stored

COSINE = 0.95
AXES = 6  # leading principal components in the grid
INTERVAL = 4096  # vectors
LEAF = 512
_BLOCK = "interval long, low array<double>, high array<double>, ids array<long>, copies array<long>, dims int, units binary"


def _units(batch: pa.RecordBatch) -> list[np.ndarray]:
    rows = [np.asarray(v.values, dtype=np.float64) for v in batch["vector"]]
    return [r / np.linalg.norm(r / m) / m if (m := np.abs(r).max()) else r for r in rows]


def _moments(dims: int):
    """Sum, count and second moments of a task's vectors, as (position, value) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            rows = np.array([u for u in _units(batch) if len(u) == dims]).reshape(-1, dims)
            rows = np.column_stack((rows, np.ones(len(rows))))
            total += rows.T @ rows
        yield from batches_of({"position": np.arange(total.size), "value": total.ravel()})

    return run


def principal_axes(vectors: DataFrame, axes: int = AXES) -> np.ndarray:
    """The leading principal axes of all unit vectors of the commonest length (dims x axes)."""
    dims = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if dims is None:
        return np.zeros((0, 0))
    moments = vectors.select("vector").mapInArrow(_moments(dims["dims"]), "position long, value double")
    sums = moments.groupBy("position").agg(F.sum("value").alias("value")).toPandas().sort_values("position")
    total = sums["value"].to_numpy().reshape(dims["dims"] + 1, -1)
    mean = total[-1, :-1] / total[-1, -1]
    _, found = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return found[:, ::-1][:, :axes]


def _projected(unit: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Grid coordinates; vectors of another length than the axes have none and stay together."""
    return unit @ axes if len(unit) == len(axes) else np.zeros(axes.shape[1])


def _cells(axes: np.ndarray, width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [[len(u), *np.floor(_projected(u, axes) / width).astype(int).tolist()] for u in _units(batch)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], batch["vector"], pa.array(cells, pa.list_(pa.int32()))], ["id", "copies", "vector", "cells"])

    return run


def _intervals(axes: np.ndarray):
    """Pack a task's sorted vectors into intervals with their bounding boxes."""

    def packed(n: int, ids: list, copies: list, units: list) -> pa.RecordBatch:
        places = np.array([_projected(u, axes) for u in units])
        columns = [[(TaskContext.get().partitionId() << 32) + n], [places.min(axis=0).tolist()], [places.max(axis=0).tolist()], [ids], [copies], [len(units[0])], [np.array(units).tobytes()]]
        kinds = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["interval", "low", "high", "ids", "copies", "dims", "units"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, ids, copies, units = 0, [], [], []
        for batch in batches:
            for i, c, u in zip(batch["id"].to_pylist(), batch["copies"].to_pylist(), _units(batch), strict=True):
                if units and (len(units) == INTERVAL or len(u) != len(units[0])):
                    yield packed(n, ids, copies, units)
                    n, ids, copies, units = n + 1, [], [], []
                ids.append(i)
                copies.append(c)
                units.append(u)
        if units:
            yield packed(n, ids, copies, units)

    return run


def _near_intervals(intervals: DataFrame, width: float) -> DataFrame:
    """Pairs of intervals whose boxes are within ``width``, found by the grid cells of the first two axes."""

    def cells(axis: int, margin: int):
        return F.sequence(*(F.floor(F.col(c)[axis] / width).cast("int") + m for c, m in (("low", -margin), ("high", margin))))

    boxes = intervals.select("interval", "dims", "low", "high")

    def spread(margin: int, name: str) -> DataFrame:
        once = boxes.select("*", F.explode(cells(0, margin)).alias("x")).select("*", F.explode(cells(1, margin)).alias("y"))
        return once.select("x", "y", "dims", *(F.col(c).alias(f"{name}_{c}") for c in ("interval", "low", "high")))

    pairs = spread(0, "a").join(spread(1, "b"), ["x", "y", "dims"]).where("a_interval <= b_interval")
    gaps = F.transform(F.arrays_zip("a_low", "a_high", "b_low", "b_high"), lambda z: F.greatest(z["a_low"] - z["b_high"], z["b_low"] - z["a_high"], F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g)
    return pairs.where(apart <= width * width * (1 + 1e-9)).select(F.col("a_interval").alias("a"), F.col("b_interval").alias("b")).distinct()


def _compared(axes: np.ndarray, cosine: float):
    width = float(np.sqrt(2 - 2 * cosine)) * (1 + 1e-9)

    def close(a: np.ndarray, b: np.ndarray) -> bool:
        gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
        return bool(gap @ gap <= width * width)

    def leaves(a: np.ndarray, b: np.ndarray, i: int, j: int, own: bool) -> Iterator[tuple[int, int, int, int]]:
        """Pairs of short intervals (start and length on either side) that may hold links."""
        if own and j < i or not close(a, b):
            return
        if max(len(a), len(b)) <= LEAF:
            yield i, len(a), j, len(b)
            return
        for s in (slice(0, (len(a) + 1) // 2), slice((len(a) + 1) // 2, None)):
            for t in (slice(0, (len(b) + 1) // 2), slice((len(b) + 1) // 2, None)):
                if len(a[s]) and len(b[t]):
                    yield from leaves(a[s], b[t], i + s.start, j + t.start, own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch["a"][row] == batch["b"][row]
                a_ids, b_ids, a_copies, b_copies = (np.asarray(batch[c][row].values) for c in ("a_ids", "b_ids", "a_copies", "b_copies"))
                dims = batch["dims"][row].as_py()
                a, b = (np.frombuffer(batch[c][row].as_py()).reshape(-1, dims) for c in ("a_units", "b_units"))
                places = [x @ axes if dims == len(axes) else np.zeros((len(x), 1)) for x in (a, b)]
                a_links, b_links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                root = np.arange(len(a) + (0 if own else len(b)))  # enough links to connect what is linked

                def find(x: int, root=root) -> int:
                    while root[x] != x:
                        root[x] = root[root[x]]
                        x = root[x]
                    return x

                tied: list[tuple[int, int]] = []
                for i, n, j, m in leaves(*places, 0, 0, own):
                    near = a[i : i + n] @ b[j : j + m].T >= cosine
                    if own and i == j:
                        near = np.triu(near, 1)
                    if not near.any():
                        continue
                    a_links[i : i + n] += near @ b_copies[j : j + m]
                    b_links[j : j + m] += a_copies[i : i + n] @ near
                    for x, y in np.argwhere(near).tolist():
                        p, q = find(i + x), find(j + y + (0 if own else len(a)))
                        if p != q:
                            root[max(p, q)] = min(p, q)
                            tied.append((i + x, j + y))
                for ids, n in ((a_ids, a_links), (b_ids, b_links)):
                    if n.any():
                        yield from batches_of({"a": ids[n > 0], "b": ids[n > 0], "n": n[n > 0]})
                if tied:
                    x, y = np.array(tied).T
                    yield from batches_of({"a": a_ids[x], "b": b_ids[y], "n": np.zeros(len(x), np.int64)})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what is linked.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (is that id its own).
    Null, empty and zero vectors and those with null or non-finite parts link with nothing,
    nor do vectors of different lengths. Equal vectors are compared as one.
    """
    parts = partitions(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), ordered_id(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = stored(rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    axes, width = principal_axes(distinct), float(np.sqrt(2 - 2 * cosine))
    if not axes.size:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    ordered = distinct.select("id", "copies", "vector").mapInArrow(_cells(axes, width), "id long, copies long, vector array<double>, cells array<int>")
    keys = [F.col("cells")[i] for i in range(axes.shape[1] + 1)]
    ordered = ordered.repartitionByRange(max(1, parts // 2), *keys, "id").sortWithinPartitions(*keys, "id")
    intervals = stored(ordered.mapInArrow(_intervals(axes), _BLOCK), "intervals")
    left = intervals.select(F.col("interval").alias("a"), "dims", F.col("ids").alias("a_ids"), F.col("copies").alias("a_copies"), F.col("units").alias("a_units"))
    right = intervals.select(F.col("interval").alias("b"), F.col("ids").alias("b_ids"), F.col("copies").alias("b_copies"), F.col("units").alias("b_units"))
    pairs = _near_intervals(intervals, width).join(left, "a").join(right, "b")
    found = stored(pairs.mapInArrow(_compared(axes, cosine), "a long, b long, n long"), "vector_links")
    groups = components(found.where("a != b").select("a", "b")).withColumnRenamed("node", "id")
    direct = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    each = distinct.join(direct, "id", "left").join(groups, "id", "left")
    each = stored(each.select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")), "vector_groups")
    component = F.coalesce("component", "id")
    return rows.withColumn("sound", sound).join(each.withColumn("sound", F.lit(True)), ["sound", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
