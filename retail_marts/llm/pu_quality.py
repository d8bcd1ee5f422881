"""Quality of web texts from trusted good examples and unlabelled text.

Positive-unlabelled learning needs no bad examples: what all text looks like, less the good
share, is what bad text looks like. With the squared loss, both parts of that risk are
functions of first and second moments of the features, so one pass over the whole corpus
gathers all that the fit needs, however large the corpus. The part for bad text can't be
negative; where the estimate falls below zero it is taken as zero.

Texts are read once, to measure them; the fit, the join with the trusted examples and the
scores use the measures alone, a few numbers for each text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.tables import batches_of

KNOTS = np.array([0.0, 0.01, 0.03, 0.08, 0.2, 0.45, 1.0])  # shares are read off between these
PIECE = 1 << 18  # characters measured at once
_SIGNS = re.compile(r"[^\w\s]")
_NAMES = ["upper", "digits", "signs", "odd signs", "signs at word ends", "lines seen before", "words repeated at once", "commonest word", "words seen before", "long words", "short words", "lone signs", "title words", "breaks", "wide"]


def measures(text: str) -> np.ndarray:
    """Shares from 0 to 1 that describe a text's form, whatever its language; 0 for an empty text.

    A long text is measured piece by piece and the pieces averaged by length.
    """
    total, size = np.zeros(len(_NAMES)), 0
    for at in range(0, len(text), PIECE):
        part = text[at : at + PIECE]
        words, lines = part.split(), [x for x in part.split("\n") if x]
        if not words:
            continue
        n, letters = len(words), len(part)
        signs = _SIGNS.findall(part)
        counts = Counter(words)
        values = [
            sum(map(str.isupper, words)) / n,
            len(re.findall(r"\d", part)) / letters,
            min(1, len(signs) / n / 2),
            sum(s not in ".,;:'\"-()?" for s in signs) / n / 3,
            sum(not w[-1].isalnum() for w in words) / n,
            1 - len(set(lines)) / max(1, len(lines)),
            sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
            counts.most_common(1)[0][1] / n,
            1 - len(counts) / n,
            sum(len(w) > 14 for w in words) / n,
            sum(len(w) < 4 for w in words) / n,
            sum(len(w) == 1 and not w.isalnum() for w in words) / n,
            sum(map(str.istitle, words)) / n,
            min(1, part.count("\n") / n),
            sum(len(w) for w in words) / n / 20,
        ]
        total += letters * np.minimum(values, 1)
        size += letters
    return total / max(size, 1)


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``measures`` of each text, empty for an empty or null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(text) if (text := t.as_py()) else [] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "measures"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, measures array<double>")


def _features(batch: pa.RecordBatch) -> np.ndarray:
    """One row for each text: its measures, each spread over the knots around its value, and a constant.

    The constant is 1, and 0 for an empty text.
    """
    filled = np.array([len(m) > 0 for m in batch["measures"]], dtype=bool)
    x = batch["measures"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(_NAMES))
    at = np.clip(np.searchsorted(KNOTS, x, side="right") - 1, 0, len(KNOTS) - 2)
    part = (x - KNOTS[at]) / (KNOTS[at + 1] - KNOTS[at])
    spread = np.zeros((*x.shape, len(KNOTS)))
    np.put_along_axis(spread, at[..., None], (1 - part)[..., None], axis=2)
    np.put_along_axis(spread, at[..., None] + 1, part[..., None], axis=2)
    rows = np.zeros((len(filled), len(_NAMES) * len(KNOTS) + 1))
    rows[filled, :-1] = spread.reshape(len(x), len(_NAMES) * len(KNOTS))
    # Every measure of an empty text is 0, the first knot.
    rows[~filled, 0:-1:len(KNOTS)] = 1.0
    rows[:, -1] = filled
    return rows


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of features and of their products, apart for trusted and for all texts."""
    size = len(_NAMES) * len(KNOTS) + 1
    sums = {good: np.zeros((size + 1, size)) for good in (0, 1)}
    for batch in batches:
        rows = _features(batch)
        good = np.asarray(batch["good"]).astype(bool)
        for name, part in ((0, rows), (1, rows[good])):
            sums[name] += np.vstack((part.T @ part, part.sum(axis=0)))
    for good, total in sums.items():
        if (used := np.flatnonzero(total)).size:
            yield from batches_of({"good": np.full(len(used), good), "position": used, "value": total.ravel()[used]})


@dataclass
class QualityModel:
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((1 + rows @ self.weights) / 2, 0, 1)


def fit(measured: DataFrame, prior: float, ridge: float = 3.0, rounds: int = 30) -> QualityModel:
    """Minimise the non-negative risk over ``measured`` (measures, good boolean: a trusted example).

    ``prior`` is the estimated share of good texts. All rows count as unlabelled text. Without
    any trusted row every text scores 0. ``ridge`` pulls the weights, but for the constant,
    towards zero, the less the more trusted rows there are.
    """
    size = len(_NAMES) * len(KNOTS) + 1
    sums = measured.select("measures", F.coalesce("good", F.lit(False)).cast("int").alias("good")).mapInArrow(_moments, "good long, position long, value double")
    total = np.zeros((2, (size + 1) * size))
    for row in sums.groupBy("good", "position").agg(F.sum("value").alias("value")).toPandas().itertuples():
        total[row.good, row.position] = row.value
    total = total.reshape(2, size + 1, size)
    counts = total[:, -1, -1]
    if not counts[1]:
        return QualityModel(np.append(np.full(size - 1, -1 / len(_NAMES)), 0.0))
    (u2, u1), (p2, p1) = ((t[:-1] / n, t[-1] / n) for t, n in zip(total, counts, strict=True))

    def bad_risk(w: np.ndarray) -> float:
        """Mean of (1 + g)^2 / 4 over all texts less the good share's."""
        return float((1 + 2 * u1 @ w + w @ u2 @ w) - prior * (1 + 2 * p1 @ w + w @ p2 @ w)) / 4

    pull = np.diag(np.append(np.full(size - 1, ridge / counts[1]), 1e-9))

    def best(share: float) -> np.ndarray:
        """Weights of the least risk when the part for bad text counts by ``share``."""
        return np.linalg.solve((1 - share) * prior * p2 + share * u2 + pull, prior * p1 - share * (u1 - prior * p1))

    # Where the clamp binds, the minimum lies where the part for bad text is just zero.
    low, high = 0.0, 1.0
    w = best(high)
    for _ in range(rounds if bad_risk(w) < 0 else 0):
        middle = (low + high) / 2
        w = best(middle)
        low, high = (middle, high) if bad_risk(w) >= 0 else (low, middle)
    return QualityModel(w)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Score each measured text from 0 to 1, higher for better: ``doc_id`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(_features(batch)))], ["doc_id", "score"])

    return measured.select("doc_id", "measures").mapInArrow(run, "doc_id long, score double")
