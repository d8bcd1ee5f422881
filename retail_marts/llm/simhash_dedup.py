"""Near-duplicate texts by SimHash: fingerprints within a few differing bits.

A text's 64-bit fingerprint is the majority vote, bit by bit, over the hashes of its word
shingles. Distinct fingerprints are joined with themselves in binary tries: two nodes of a
trie are walked down together, the bits in which their paths differ are counted, and a pair
of nodes is left as soon as the count exceeds the budget.

To spread the join, the 64 bits are cut into six blocks. Fingerprints that differ in at most
four bits agree in at least two whole blocks, so each fingerprint goes into one trie for each
of the 15 pairs of blocks, together with those that have the same bits there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.tables import batches_of, components, partitions, stored

SHINGLE = 4  # words
MAX_BITS = 4
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]  # lowest bit, width
PAIRS_AT_ONCE = 1 << 19
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20


def _words(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece, so that a very long text needs little memory."""
    at = 0
    while at < len(data):
        cut = _SPACE.search(data, at + _PIECE)
        end = cut.start() if cut else len(data)
        yield data[at:end].split()
        at = end


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The text's SimHash over its word shingles, repeats included; 0 for a text without words.

    Words are split at ASCII white space and A-Z are lower-cased. A text with fewer words
    than a shingle is one shingle.
    """
    count, votes, carry, hashed = 0, np.zeros(64, dtype=np.int64), [], partial(xxhash.xxh64_intdigest, seed=42)
    for words in _words(text.encode("utf-8", "surrogatepass").lower()):
        words = carry + words
        if len(words) < shingle:
            carry = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        slices = map(slice, starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
        hashes = np.fromiter(map(hashed, map(joined.__getitem__, slices)), dtype=">u8", count=len(words) - shingle + 1)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        count += len(hashes)
        carry = words[len(words) - shingle + 1 :]
    if not count:
        return hashed(b" ".join(carry)) if carry else 0
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def trie_pairs(values: np.ndarray, begin: np.ndarray, end: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` that differ in at most ``budget`` bits, within each trie.

    ``values`` is sorted within each range ``begin``-``end``; such a range is a trie, and a
    node is the range of the values below it. Walks all tries at once, level by level, and
    sets pairs of nodes aside when there are too many to hold.
    """
    ones: dict[int, np.ndarray] = {}

    def split(lo: np.ndarray, hi: np.ndarray, level: int) -> np.ndarray:
        if level not in ones:
            bit = (values >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.concatenate(([0], np.cumsum(bit, dtype=np.int32)))
        return hi - (ones[level][hi] - ones[level][lo])

    waiting = [(0, np.stack([begin, end, begin, end, np.zeros_like(begin)]))]
    while waiting:
        level, nodes = waiting.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            waiting += [(level, nodes[:, :half]), (level, nodes[:, half:])]
            continue
        a, a_end, b, b_end, _ = nodes
        leaf = (a_end - a == 1) & (b_end - b == 1)
        if leaf.any():
            i, j = a[leaf], b[leaf]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
            if near.any():
                yield i[near], j[near]
            nodes = nodes[:, ~leaf]
        if level == 64 or not nodes.shape[1]:
            continue
        a, a_end, b, b_end, bits = nodes
        a_mid, b_mid, one = split(a, a_end, level), split(b, b_end, level), bits + 1
        crossed = a != b  # a node paired with itself has its two halves meet once
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, bits]),
                np.stack([a_mid, a_end, b_mid, b_end, bits]),
                np.stack([a, a_mid, b_mid, b_end, one]),
                np.stack([a_mid, a_end, b, b_mid, one])[:, crossed],
            ],
            axis=1,
        )
        a, a_end, b, b_end, bits = children
        waiting.append((level + 1, children[:, (a_end > a) & (b_end > b) & (bits <= budget)]))


def _joined(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of each pair; ``label`` holds the smallest index of each group."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up


def _trie_links(budget: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in _ended(batches):
            if batch is not None:
                held = [np.concatenate((x, np.asarray(batch[c]))) for x, c in zip(held, ("part", "print"), strict=True)]
            if not len(held[0]):
                continue
            cut = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            part, prints = held[0][:cut], held[1][:cut]
            held = [x[cut:] for x in held]
            begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if cut else np.empty(0, np.int64)
            end = np.append(begin[1:], cut) if cut else begin
            many = end - begin > 1
            label = np.arange(cut)
            values = prints.view(np.uint64) ^ np.uint64(1 << 63)  # unsigned values in the order of the signed ones
            for i, j in trie_pairs(values, begin[many], end[many], budget):
                _joined(label, i, j)
            later = np.flatnonzero(label != np.arange(cut))
            yield from batches_of({"a": prints[label[later]], "b": prints[later]})

    return run


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct values of ``print`` that connect all within ``max_bits`` bits.

    Of the pairs found together in one trie only as many are given as connect them.
    """
    if max_bits > len(BLOCKS) - 2:
        raise ValueError(f"at most {len(BLOCKS) - 2} differing bits leave two blocks equal")
    parts = []
    for n, blocks in enumerate(combinations(BLOCKS, 2)):
        key = F.lit(n)
        for low, width in blocks:
            key = F.shiftleft(key.cast("long"), width).bitwiseOR(F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << width) - 1)))
        parts.append(key)
    tries = prints.select("print", F.explode(F.array(*parts)).alias("part")).repartition(partitions(prints.sparkSession), "part")
    return tries.sortWithinPartitions("part", "print").select("part", "print").mapInArrow(_trie_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group. A null text has no words, so its
    fingerprint is 0, which links like any other. A row without an id gets its group's
    smallest id, or null if none of the group has one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints(shingle), "doc_id long, print long"), "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_prints")
    group = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "print")
    linked = distinct.join(group, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored(linked.join(smallest, "component").select("print", "component_id"), "groups")
    return prints.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that have the smallest id of their near-duplicate group.

    Of rows that share an id one stays. Rows without an id all stay, as nothing tells them apart.
    """
    groups = stored(near_duplicates(docs, id_col, text_col).where("doc_id is not null"), "groups")
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(copies, id_col, "left_anti")
    repeated = groups.groupBy(F.col("doc_id").alias(id_col)).count().where("count > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]))
