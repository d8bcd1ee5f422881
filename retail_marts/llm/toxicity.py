"""Toxicity of texts from a weighted lexicon of word beginnings.

Texts are folded first: case, look-alike letters of other scripts, and digits or signs used
as letters. An Aho-Corasick automaton then finds all terms in one pass. A text's score comes
from the summed weights of its terms, normalised by its length; harmless phrases that
hold a term cancel it. Lexicon, phrases and scale are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.tables import batches_of, stored

# Letters of other scripts, digits and signs that stand in for Latin letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
LABELLED = 8_000  # at most so many texts of either label are learned from
SHORTEST, LONGEST = 4, 12  # letters of a term
LEAST_CONTEXTS = 4  # different preceding words; copies of one text give a term only one
LEAST_TEXTS = 3  # toxic texts that hold a term, however many are labelled
PIECE = 1 << 20
_BREAKS = {c: " " for c in range(128) if not chr(c).isalnum() and chr(c) not in LOOKALIKES}
_FOLD = str.maketrans(LOOKALIKES) | _BREAKS
_WIDE = re.compile("[！-～]")


def fold(text: str) -> str:
    """Lower case, look-alikes replaced, punctuation as blanks."""
    if not text.isascii():
        text = _WIDE.sub(lambda m: chr(ord(m[0]) - 0xFEE0), text)
    return text.lower().translate(_FOLD)


def _pieces(text: str) -> Iterator[str]:
    """A long text in parts that overlap by nothing: cut at blanks, so no word is split."""
    at = 0
    while at < len(text):
        cut = text.find(" ", at + PIECE)
        end = len(text) if cut < 0 else cut
        yield fold(text[at:end])
        at = end


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless phrases and the scale of the score."""

    terms: dict[str, float]
    harmless: set[str] = field(default_factory=set)
    slope: float = 1.0
    offset: float = -1.0

    def scores(self, densities: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * densities, -500, 500)))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(" " + term, (weight, len(term) + 1))
        for phrase in self.harmless:
            term = next((t for t in self.terms if phrase.startswith(t)), None)
            if term:
                found.add_word(f" {phrase} ", (-self.terms[term], 0))
        if len(found):
            found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the terms found per 100 words, on a log scale; 0 for a text without any."""
    total, words = 0.0, 0
    for piece in _pieces(text):
        words += piece.count(" ") + 1
        if len(automaton):
            total += sum(value[0] for _, value in automaton.iter(f" {piece} "))
    return float(np.log1p(100 * max(total, 0.0) / max(words, 10)))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word beginnings with a hash of the word before them."""
    for batch in batches:
        seen: set[tuple[str, int]] = set()
        for text in batch["text"]:
            for piece in _pieces(text.as_py() or ""):
                words = piece.split()
                for before, word in zip(["", *words], words, strict=False):
                    context = xxhash.xxh3_64_intdigest(before) >> 1
                    seen.update((word[:n], context) for n in range(SHORTEST, min(len(word), LONGEST) + 1))
        yield from _counted(seen)


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word beginnings with the number of texts that hold them."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"]:
            words = {word for piece in _pieces(text.as_py() or "") for word in piece.split()}
            counts.update({word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)})
        yield from _counted(counts.items())


def _counted(rows) -> Iterator[pa.RecordBatch]:
    if rows:
        term, n = zip(*rows, strict=True)
        yield from batches_of({"term": pa.array(term), "n": pa.array(n, pa.int64())})


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", limit: int = LABELLED) -> Lexicon:
    """Learn terms and scale from up to ``limit`` texts of either label (1 toxic, 0 clean).

    A term is a word beginning that follows many different words in toxic texts and is
    rare in clean ones, made as long as it can be without losing places. Rows without text
    or label are ignored. Where no term can be learned, as without toxic rows, the lexicon is
    empty and all texts score as clean.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text is not null")
    parts = (rows.where(F.col("label") == n).select("text").orderBy(F.xxhash64("text")).limit(limit).repartition(8) for n in (1, 0))
    toxic, clean = (stored(part, "labelled") for part in parts)
    n_toxic, n_clean = toxic.count(), clean.count()
    contexts = toxic.mapInArrow(_contexts, "term string, n long").groupBy("term").agg(F.count_distinct("n").alias("places"))
    held = [p.mapInArrow(_texts_with, "term string, n long").groupBy("term").agg(F.sum("n").alias(name)) for p, name in ((toxic, "in_toxic"), (clean, "in_clean"))]
    # Only terms that mark toxic texts leave the cluster.
    seen = contexts.where(F.col("places") >= LEAST_CONTEXTS).join(held[0].where(F.col("in_toxic") >= LEAST_TEXTS), "term")
    seen = seen.join(held[1], "term", "left").withColumn("in_clean", F.coalesce("in_clean", F.lit(0)))
    weight = F.log((F.col("in_toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("in_clean") + 0.5) / (n_clean + 1))
    marks = (F.col("weight") >= 3) & (F.col("in_clean") <= 0.1 * F.col("in_toxic"))
    strong = {r["term"]: r for r in seen.withColumn("weight", weight).where(marks).collect()}
    support = {term: r["places"] for term, r in strong.items()}
    terms = {}
    longer: dict[str, list[str]] = {}
    for t in strong:
        longer.setdefault(t[:-1], []).append(t)
    for t in sorted(strong, key=len):
        if any(t[:n] in strong for n in range(SHORTEST, len(t))):
            continue
        while best := max((x for x in longer.get(t, []) if support[x] >= 0.9 * support[t]), key=support.get, default=None):
            t = best
        terms[t] = strong[t]["weight"]
    lexicon = Lexicon(terms)
    if not terms:
        return lexicon
    lexicon.harmless = _harmless(lexicon, toxic, clean)
    return _scaled(lexicon, toxic, clean)


def _harmless(lexicon: Lexicon, toxic: DataFrame, clean: DataFrame) -> set[str]:
    """Pairs of words that begin with a term, found in several clean texts and in no toxic one."""
    terms = tuple(lexicon.terms)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                words = [w for piece in _pieces(text.as_py()) for w in piece.split()]
                found.update({f"{a} {b}" for a, b in zip(words, words[1:], strict=False) if a.startswith(terms)})
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array(list(found.values()), pa.int64())], ["phrase", "n"])

    each = [p.mapInArrow(phrases, "phrase string, n long").groupBy("phrase").agg(F.sum("n").alias("n")) for p in (clean, toxic)]
    return {r["phrase"] for r in each[0].where("n >= 3").join(each[1], "phrase", "left_anti").collect()}


def _densities(lexicon: Lexicon, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            values = np.array([density(t.as_py() or "", automaton) for t in batch["text"]], dtype=np.float64)
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in rest), pa.array(values if name == "density" else lexicon.scores(values))], [*rest, name])

    return run


def _scaled(lexicon: Lexicon, toxic: DataFrame, clean: DataFrame) -> Lexicon:
    """Fit the logistic scale of the density, with both labels weighted alike."""
    raw = _densities(lexicon, "density")
    values = [part.mapInArrow(raw, "density double").toPandas()["density"].to_numpy() for part in (toxic, clean)]
    if not all(map(len, values)):
        return lexicon
    x = np.column_stack((np.concatenate(values), np.ones(sum(map(len, values)))))
    y = np.repeat([1.0, 0.0], list(map(len, values)))
    share = np.repeat([0.5 / len(v) for v in values], list(map(len, values)))
    fitted = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (share * (y - p)) - 1e-3 * fitted)
        fitted = fitted + np.clip(step, -5, 5)
    if fitted[0] > 0:  # else more terms would make a text look cleaner
        lexicon.slope, lexicon.offset = map(float, fitted)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text from 0 to 1: columns ``doc_id`` and ``score``. Null and empty texts score as clean."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_densities(lexicon, "score"), "doc_id long, score double")


def keep_clean(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``; null and empty texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            densities = np.array([density(t.as_py() or "", automaton) for t in batch[text_col]], dtype=np.float64)
            yield batch.filter(pa.array(lexicon.scores(densities) < threshold))

    return docs.mapInArrow(run, docs.schema)
