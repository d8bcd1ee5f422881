"""Removal of long byte strings that occur earlier in the corpus.

A byte goes when a string of ``length`` bytes that covers it also starts earlier: in
a document with a smaller id, or further left in the same one. Strings are judged on
the input as it came, so overlapping repeats count in full.

The method is suffix sorting by bucket refinement, on a sample of suffixes that every
repeat must hit. The start positions of all strings are cut into runs whose strings
share one q-gram (the one with the smallest hash). The q-gram is the run's first
bucket. Runs are sorted by bucket and then by the identifier of the bytes at later
offsets, which is itself made of the identifiers of shorter pieces. Then

* a bucket with one run is finished: nothing in it repeats;
* runs with equal bytes are finished but for the earliest: all their strings repeat;
* what stays open is cut into shorter runs and refined again, down to single strings.

Sorting is by range over (bucket, identifier), so a q-gram that most documents hold is
spread over tasks, and each task reads its sorted rows as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_marts.llm.tables import batches_of, ordered_id, partitions, stored

LENGTH = 100  # bytes of a string that counts as repeated
GRAM = 25
WINDOW = LENGTH - GRAM + 1  # q-grams in one string
STEP = 9  # strings in a run of the second round
PIECE = 1 << 19  # string starts handled at once; bounds memory for very long texts

_A, _B, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(29)
_ROWS = "bucket long, ident long, doc long, at long"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _A
    h ^= h >> _SHIFT
    h += b
    h *= _B
    h ^= h >> _SHIFT
    return h


def _identifiers(data) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers of the 25, 50 and 100 bytes from each offset, each made of shorter ones."""
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)).copy()
    sixteen = _mix(eight[:-8], eight[8:])
    gram = _mix(sixteen[:-9], sixteen[9:])
    half = _mix(gram[:-25], gram[25:])
    return gram, half, _mix(half[:-50], half[50:])


def _anchored_runs(gram: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of strings that share their smallest q-gram, and that q-gram.

    ``ends`` are the ends of the documents that were laid end to end; strings across them don't count.
    """
    low = gram
    for shift in (1, 2, 4, 8, 16, 32, WINDOW - 64):
        low = np.minimum(low[:-shift], low[shift:])
    cut = gram[WINDOW - 1 :] == low
    cut[1:] |= low[1:] != low[:-1]
    inside = np.ones(len(low), dtype=bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
        if end < len(cut):
            cut[end] = True
    cut[0] = True
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(low)) - 1
    # A run that reaches into the strings across a border ends before them.
    good = np.flatnonzero(inside[first])
    first, last = first[good], last[good]
    border = ends[np.searchsorted(ends, first, side="right")] - LENGTH
    return first, np.minimum(last, border), low[first]


def _packed(at: np.ndarray, count: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """Start, number of strings (up to 127) and the text's tag in one long."""
    return (at.astype(np.int64) << 23) | (count.astype(np.int64) << 16) | tag


def _rows(bucket, ident, doc, at) -> dict:
    return {"bucket": bucket.view(np.int64), "ident": ident.view(np.int64), "doc": doc, "at": at}


def _pieces(docs: list[tuple[int, int, bytes]]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lay short texts end to end and cut long ones, with overlap, into bounded pieces.

    Gives the bytes and, for each text in them, its end, id, tag and offset in its document.
    """
    held, size = [], 0

    def out():
        ends = np.cumsum([len(x[3]) for x in held])
        return b"".join(x[3] for x in held), ends, *(np.array([x[i] for x in held], dtype=np.int64) for i in range(3))

    for doc, tag, text in docs:
        for offset in range(0, max(1, len(text) - LENGTH + 1), PIECE):
            part = text[offset : offset + PIECE + LENGTH - 1]
            if len(part) < LENGTH:
                continue
            held.append((doc, tag, offset, part))
            size += len(part)
            if size >= PIECE:
                yield out()
                held, size = [], 0
    if held:
        yield out()


def _first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = list(zip(batch["doc"].to_pylist(), batch["tag"].to_pylist(), (x.as_py() for x in batch["text"]), strict=True))
        found = []
        for data, ends, doc, tag, offset in _pieces(docs):
            gram, _, string = _identifiers(data)
            first, last, bucket = _anchored_runs(gram, ends)
            own = np.searchsorted(ends, first, side="right")
            starts = np.concatenate(([0], ends[:-1]))
            at = first - starts[own] + offset[own]
            ident = _mix(string[first], string[last]) + (last - first).astype(np.uint64)
            found.append((bucket, ident, doc[own], _packed(at, last - first + 1, tag[own])))
        if found:
            bucket, ident, doc, at = (np.concatenate(x) for x in zip(*found, strict=True))
            yield from batches_of(_combined(bucket, ident, doc, at))


def _combined(bucket: np.ndarray, ident: np.ndarray, doc: np.ndarray, at: np.ndarray) -> dict:
    """Settle repeats within the batch: only the earliest of equal runs takes part in the sort.

    The others are known to repeat. They travel with ``at`` complemented (negative), under
    scattered buckets, so that a passage found in most documents has few rows to sort.
    """
    order = np.lexsort((at, doc, ident, bucket))
    bucket, ident, doc, at = bucket[order], ident[order], doc[order], at[order]
    same = np.zeros(len(bucket), dtype=bool)
    same[1:] = (bucket[1:] == bucket[:-1]) & (ident[1:] == ident[:-1])
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    later = same & ((doc != doc[lead]) | (at >> 23 != at[lead] >> 23))
    bucket = np.where(later, _mix(at.view(np.uint64), doc.view(np.uint64)), bucket)
    return _rows(bucket, ident, doc, np.where(later, ~at, at))


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read runs sorted by (bucket, ident, doc, at); give those that repeat and those still open.

    A bucket at either edge of the task may go on in another task, so its runs count as open
    if they could be alone; a needless refinement costs a little and changes nothing.
    """
    held = None
    edge = True
    for batch in batches:
        if not batch.num_rows:
            continue
        new = [np.asarray(batch[c]) for c in ("bucket", "ident", "doc", "at")]
        rows = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
        cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last bucket may go on
        if cut:
            yield from _judged([x[:cut] for x in rows], edge, False)
            edge = False
        held = [x[cut:] for x in rows]
        if len(held[0]) > 4 * PIECE:
            # A very common bucket: settle what has been seen but for its last identifier.
            cut = int(np.searchsorted(held[1], held[1][-1]))
            if cut:
                yield from _judged([x[:cut] for x in held], True, True)
                held, edge = [x[cut:] for x in held], True
    if held is not None:
        yield from _judged(held, True, True)


def _judged(rows: list[np.ndarray], first_open: bool, last_open: bool) -> Iterator[pa.RecordBatch]:
    bucket, ident, doc, at = rows
    known = at < 0
    if known.any():
        yield from batches_of({"doc": doc[known], "at": ~at[known], "open": np.zeros(int(known.sum()), dtype=bool)})
        bucket, ident, doc, at = (x[~known] for x in rows)
    if not len(bucket):
        return
    new_bucket = np.append(True, bucket[1:] != bucket[:-1])
    new_ident = new_bucket.copy()
    new_ident[1:] |= ident[1:] != ident[:-1]
    lead = np.maximum.accumulate(np.where(new_ident, np.arange(len(doc)), 0))
    repeats = (doc != doc[lead]) | (at >> 23 != at[lead] >> 23)
    group = np.cumsum(new_bucket) - 1
    mixed = np.bincount(group, weights=new_ident) > 1
    mixed[0] |= first_open
    mixed[-1] |= last_open
    still = ~repeats & mixed[group]
    keep = repeats | still
    yield from batches_of({"doc": doc[keep], "at": at[keep], "open": still[keep]})


def _refined(step: int):
    """Cut the open runs of each text into runs of up to ``step`` strings, aligned to the shared q-gram."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            lists = batch["runs"]
            texts = batch["text"]
            for i, (doc, tag) in enumerate(zip(batch["doc"].to_pylist(), batch["tag"].to_pylist(), strict=True)):
                runs = np.sort(lists[i].values.to_numpy(zero_copy_only=False))
                text = texts[i].as_py()
                at, count = runs >> 23, (runs >> 16) & 127
                # Texts laid end to end from the open runs alone: as much work as there are open strings.
                for lo in range(0, len(runs), PIECE // 256):
                    found.append(_cut_runs(text, doc, tag, at[lo : lo + PIECE // 256], count[lo : lo + PIECE // 256], step))
                    if sum(len(x[0]) for x in found) > PIECE:
                        yield from batches_of(_rows(*(np.concatenate(x) for x in zip(*found, strict=True))))
                        found = []
            if found:
                yield from batches_of(_rows(*(np.concatenate(x) for x in zip(*found, strict=True))))

    return cut


def _cut_runs(text: bytes, doc: int, tag: int, at: np.ndarray, count: np.ndarray, step: int):
    data = b"".join(text[a : a + c + LENGTH - 1] for a, c in zip(at.tolist(), count.tolist(), strict=True))
    size = count + LENGTH - 1
    base = np.cumsum(size) - size
    gram, half, string = _identifiers(data)
    run = np.repeat(np.arange(len(at)), count)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    start = base[run] + inner  # each string's start in data
    if step == 1:
        found, ident = string[start], _mix(half[start + 25], gram[start + 70])
        return found, ident, np.full(len(start), doc), _packed(at[run] + inner, np.ones(len(start), dtype=np.int64), tag)
    # Every string of a run holds the bytes from the run's last start to its first string's end; the
    # smallest q-gram there (the right one of equals) is the one that they share.
    anchor = np.empty(len(at), dtype=np.int64)
    for i, (b, c) in enumerate(zip(base.tolist(), count.tolist(), strict=True)):
        common = gram[b + c - 1 : b + WINDOW]
        anchor[i] = b + WINDOW - 1 - int(np.argmin(common[::-1]))
    block = (anchor[run] - start) // step
    new = np.append(True, (run[1:] != run[:-1]) | (block[1:] != block[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    core = anchor[run[first]] - block[first] * step  # in all strings of the block: LENGTH - step + 1 bytes from here
    bucket = _mix(half[core], half[core + LENGTH - step + 1 - 50])
    ident = _mix(string[start[first]], string[start[last]]) + (last - first).astype(np.uint64)
    return bucket, ident, np.full(len(first), doc), _packed(at[run[first]] + inner[first], last - first + 1, tag)


def _sorted_runs(runs: DataFrame) -> DataFrame:
    parts = partitions(runs.sparkSession)
    ranged = runs.repartitionByRange(parts, "bucket", "ident").sortWithinPartitions("bucket", "ident", "doc", "at")
    return stored(ranged.mapInArrow(_settled, "doc long, at long, open boolean"), "runs")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans, texts, lists = [], [], batch["text"], batch["runs"]
        for i in range(batch.num_rows):
            text = texts[i].as_py()
            if not lists[i].is_valid or not len(lists[i].values):
                kept.append(text)
                spans.append(0)
                continue
            runs = np.sort(lists[i].values.to_numpy(zero_copy_only=False))
            at, end = runs >> 23, (runs >> 23) + ((runs >> 16) & 127) + LENGTH - 1
            reach = np.maximum.accumulate(end)
            new = np.append(True, at[1:] > reach[:-1])
            begin, stop = at[new], np.append(reach[:-1][new[1:]], reach[-1])
            edges = [0, *np.column_stack((begin, stop)).ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append(len(begin))
        names = [n for n in batch.schema.names if n not in ("text", "runs")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[n] for n in names), pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], [*names, "kept", "n_spans"]
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte that a string of 100 bytes found earlier in the corpus covers.

    Returns one row per row of ``docs``: ``row`` (a struct of its columns but for the text),
    ``n_bytes``, ``kept`` (binary: the remaining bytes) and ``n_spans`` (maximal removed stretches).

    A null text is empty; texts under 100 bytes are kept whole. A null id counts as larger
    than every other. A row given twice (same id, same text) is one document and both rows get
    its result; rows that share an id but not the text are ordered by position alone.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row")
    texts = docs.select(row, ordered_id(id_col).alias("doc"), text.alias("text"))
    texts = texts.withColumn("tag", F.crc32("text") % 65536)

    def with_runs(runs: DataFrame, how: str, *columns: str) -> DataFrame:
        by_text = runs.groupBy("doc", (F.col("at") % 65536).alias("tag")).agg(F.collect_list("at").alias("runs"))
        return texts.select("doc", "tag", "text", *columns).join(by_text, ["doc", "tag"], how)

    rounds = [_sorted_runs(texts.select("doc", "tag", "text").mapInArrow(_first_round, _ROWS))]
    for step in (STEP, 1):
        open_runs = with_runs(rounds[-1].where("open"), "inner")
        rounds.append(_sorted_runs(open_runs.mapInArrow(_refined(step), _ROWS)))
    repeated = reduce(DataFrame.unionAll, (r.where("not open") for r in rounds))
    found = with_runs(repeated, "left", "row").select("row", F.octet_length("text").cast("long").alias("n_bytes"), "text", "runs")
    result = found.select("row", "n_bytes").schema.add("kept", "binary").add("n_spans", "long")
    return found.mapInArrow(_without_spans, result)


@F.pandas_udf(StringType())
def _readable(data: pd.Series) -> pd.Series:
    return data.map(lambda b: bytes(b).decode("utf-8", "ignore"))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated strings cut from its texts and all other columns as they were.

    A character of which only some bytes are left goes too. A null text becomes empty.
    """
    left = remove_repeats(docs, id_col, text_col)
    return left.select(*(_readable("kept").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
