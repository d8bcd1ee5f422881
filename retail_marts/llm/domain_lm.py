"""Cross-entropy difference: how much more a text reads like a target domain than like the web.

Two models, matched in everything but the texts they count, share one vocabulary: all words
and pairs of neighbours of the corpus. The loss of a token under either model mixes that of the
word and that of the pair it ends. A text's score is the mean, over its tokens, of the loss
under the background model less the loss under the target model; higher is closer to the target.

Since losses are mixed, and not probabilities, each word and pair ("gram") adds a weight that
follows from its own two counts. Grams found in a single text say nothing about any other and
count as one unknown word or pair. All others stay, however many there are, in a table spread
over the cluster. Texts meet it in a join on their own counted grams. The commonest grams, a
bounded number, are sent to every task instead, so that no task of the join gets a large share
of the rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.tables import batches_of, stored

MIX = 0.5  # weight of the pair's loss against that of the word
COMMON = 1 << 19  # a gram is common if it makes up this part of all tokens
START = np.uint64(0)  # stands before the first word
TOTAL = 0  # the gram under which all tokens are counted
LAST = np.uint64(2**64 - 1)  # ends the list of common grams, so that every search in it finds a place
_WORD = re.compile(r"\w+|[^\w\s]")
PIECE = 1 << 20
ROUNDS = 3  # texts are scored in so many parts; only one part's grams lie on disk at a time
_A, _B, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(29)


def _pieces(text: str) -> Iterator[list[str]]:
    at = 0
    while at < len(text):
        cut = text.find(" ", at + PIECE)
        end = len(text) if cut < 0 else cut
        yield _WORD.findall(text[at:end].lower())
        at = end


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


class _Ids(dict):
    """Ids of words by hash, remembered for the words seen first."""

    def __missing__(self, word: str) -> int:
        found = _hash(word)
        if len(self) < 500_000:
            self[word] = found
        return found


def _encode(text: str, ids: _Ids) -> np.ndarray:
    found = [int(START)]
    for words in _pieces(text):
        found.extend(map(ids.__getitem__, words))
    return np.array(found, dtype=np.uint64)


def _grams(tokens: np.ndarray) -> np.ndarray:
    """The ids of a text's words, which are even, and of its pairs of neighbours, which are odd."""
    h = tokens[:-1] * _A
    h ^= h >> _SHIFT
    h += tokens[1:]
    h *= _B
    return np.concatenate(((h ^ (h >> _SHIFT)) | np.uint64(1), tokens[1:] & ~np.uint64(1)))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each gram, the texts that hold it, and all tokens."""
    ids, held, size = _Ids(), [], 0
    for batch in batches:
        for text, target in zip(batch["text"], batch["target"].to_pylist(), strict=True):
            tokens = _encode(text.as_py() or "", ids)
            gram, n = np.unique(_grams(tokens), return_counts=True)
            held.append((np.append(gram, np.uint64(TOTAL)), np.append(n, len(tokens) - 1), target))
            size += len(gram)
            if size > 2 * PIECE:
                yield from batches_of(_summed(held))
                held, size = [], 0
    if held:
        yield from batches_of(_summed(held))


def _summed(held: list[tuple[np.ndarray, np.ndarray, bool]]) -> dict:
    gram, background = (np.concatenate(x) for x in list(zip(*held, strict=True))[:2])
    target = background * np.repeat([t for *_, t in held], [len(g) for g, *_ in held])
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    return {
        "gram": gram[first].view(np.int64),
        "texts": np.diff(np.append(first, len(order))),
        "background": np.add.reduceat(background[order], first),
        "target": np.add.reduceat(target[order], first),
    }


@dataclass
class DomainModel:
    """What each gram adds to a text's gain.

    ``common`` holds the ids of the commonest grams, in order, and ``weights`` what they add;
    ``others`` is a table (gram, weight) of all others. ``base`` is the gain of a token of unknown grams.
    """

    common: np.ndarray
    weights: np.ndarray
    others: DataFrame
    base: float


def fit(texts: DataFrame) -> DomainModel:
    """Count both models over ``texts`` (text, target boolean: belongs to the target domain).

    All texts count for the background. Without target texts, the target model takes all grams
    for equally likely.
    """
    marked = texts.select("text", F.coalesce("target", F.lit(False)).alias("target"))
    rows = marked.mapInArrow(_gram_counts, "gram long, texts long, background long, target long")
    counts = rows.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("texts", "background", "target")])
    is_total = F.col("gram") == TOTAL
    counts = stored(counts.where((F.col("texts") > 1) | is_total).drop("texts"), "grams")
    total = list(counts.where(is_total).select("background", "target").first() or (0, 0))
    is_pair = F.col("gram").bitwiseAND(F.lit(1)) == 1
    counts = counts.where(~is_total)
    known = {r["pair"]: r for r in counts.groupBy(is_pair.alias("pair")).agg(F.count("gram").alias("size"), F.sum("background").alias("background"), F.sum("target").alias("target")).collect()}

    def gain(pair: bool, background, target, log):
        """How much likelier a gram with these counts is under the target model."""
        size = known[pair]["size"] + 1 if pair in known else 1
        return log((target + 0.5) / (background + 0.5)) - float(np.log((total[1] + 0.5 * size) / (total[0] + 0.5 * size)))

    def unknown(pair: bool) -> float:
        seen = (known[pair]["background"], known[pair]["target"]) if pair in known else (0, 0)
        return float(gain(pair, total[0] - seen[0], total[1] - seen[1], np.log))

    def weight(pair: bool) -> Column:
        return (MIX if pair else 1 - MIX) * (gain(pair, F.col("background"), F.col("target"), F.log) - unknown(pair))

    base = MIX * unknown(True) + (1 - MIX) * unknown(False)
    weights = counts.select("gram", F.col("background").alias("n"), F.when(is_pair, weight(True)).otherwise(weight(False)).alias("weight"))
    is_common = F.col("n") * COMMON >= total[0]
    common = weights.where(is_common).select("gram", "weight").toArrow()  # at most two grams for each part of the tokens
    ids = common["gram"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    ids, added = np.append(ids[order], LAST), np.append(common["weight"].to_numpy()[order], 0.0)
    return DomainModel(ids, added, weights.where(~is_common).select("gram", "weight"), base)


def score_texts(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text: ``doc_id``, ``n_tokens`` and ``gain`` (nats per token; null for a text without tokens)."""
    table = docs.sparkSession.sparkContext.broadcast((model.common, model.weights))  # up to 16 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with its length and what its common grams add, and a row for each other gram."""
        ids = _Ids()
        common, weights = table.value
        for batch in batches:
            held, size = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                tokens = _encode(text, ids)
                gram, n = np.unique(_grams(tokens), return_counts=True)
                at = np.searchsorted(common, gram)
                found = common[at] == gram
                gain = float(n[found] @ weights[at[found]])
                row = _hash(f"{doc} {text}")
                held.append((row, doc, gain, len(tokens) - 1, gram[~found], n[~found]))
                size += len(held[-1][4])
                if size > PIECE:
                    yield from batches_of(_document_rows(held))
                    held, size = [], 0
            if held:
                yield from batches_of(_document_rows(held))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = [texts.where(F.pmod(F.hash("text"), F.lit(ROUNDS)) == n).mapInArrow(run, "row long, doc_id long, gram long, n long, gain double") for n in range(ROUNDS)]
    scored = [stored(_gains(part, model), "gains") for part in parts]
    return reduce(DataFrame.unionAll, scored)


def _gains(rows: DataFrame, model: DomainModel) -> DataFrame:
    """Look up the grams of some texts and add up what they give each text."""
    is_text = F.col("gain").isNotNull()
    # Each task keeps its part of the model as a hash table, so the many grams of the texts aren't sorted.
    met = rows.join(model.others.hint("shuffle_hash"), "gram", "left").where(is_text | F.col("weight").isNotNull())
    # Rows with the same id and text are one group, and each of them gets its result.
    sums = met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.count("gain").alias("rows"), F.sum(F.when(is_text, F.col("n"))).alias("n"), F.sum(F.coalesce("gain", F.col("n") * F.col("weight"))).alias("gain")
    )
    mean = F.when(F.col("n") > 0, F.col("gain") / F.col("n") + model.base)
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))
    return sums.select("doc_id", (F.col("n") / F.col("rows")).cast("long").alias("n_tokens"), mean.alias("gain"), each.alias("copy")).drop("copy")


def _document_rows(held: list[tuple]) -> dict:
    row, doc, gain, tokens, grams, counts = zip(*held, strict=True)
    row = np.array(row, dtype=np.uint64)
    sizes = [len(g) for g in grams]
    others = sum(sizes)
    return {
        "row": np.concatenate((row, np.repeat(row, sizes))).view(np.int64),
        "doc_id": pa.array([*doc, *[None] * others], pa.int64()),
        "gram": np.concatenate((row, *grams)).view(np.int64),  # a text's own row meets no gram
        "n": np.concatenate((np.array(tokens, dtype=np.int64), *counts)),
        "gain": pa.array([*gain, *[None] * others], pa.float64()),
    }
