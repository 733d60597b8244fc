"""Text quality classifier: a linear support vector machine on naive Bayes features.

Features are indicators of character trigrams and of trigrams of word shapes
(is the word a repeat of the one before, its length, its last character),
hashed into a fixed number of slots. Each indicator is scaled by the log ratio
of its smoothed frequencies in the two classes; a linear hinge-loss model is
then fitted by dual coordinate descent, and its margins are turned into
probabilities on rows that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.llm.words import block_words, mix, text_blocks

#: Labelled rows that a fit uses at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 12_000
SLOTS = 1 << 17

_U = np.uint64


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text of a column, the slots of the n-grams that it contains; empty texts have none."""
    for block in text_blocks(column):
        data = block.data.astype(np.uint32)
        letters = np.zeros(len(data), np.uint32)
        letters[:-2] = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        letters = (letters * np.uint32(2654435761)) >> np.uint32(16)  # the lower half of the slots

        words = block_words(block)
        repeat = np.zeros(len(words.hashes), np.uint64)
        repeat[1:] = words.hashes[1:] == words.hashes[:-1]
        length = np.minimum(words.ends - words.starts, 15).astype(np.uint64)
        shape = repeat | length << _U(1) | block.data[words.ends - 1].astype(np.uint64) << _U(5)
        shapes = np.zeros(len(shape), np.uint64)
        shapes[:-2] = mix(shape[:-2] << _U(26) | shape[1:-1] << _U(13) | shape[2:]) >> _U(48)
        shapes += _U(SLOTS // 2)

        for i in range(len(block.offsets) - 1):
            text = letters[block.offsets[i] : max(block.offsets[i], block.offsets[i + 1] - 2)]
            word = shapes[words.offsets[i] : max(words.offsets[i], words.offsets[i + 1] - 2)]
            yield np.concatenate([np.unique(text), np.unique(word).astype(np.uint32)])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, length: float, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of a hinge-loss model on scaled indicators, by dual coordinate descent; the last one is the bias.

    Rows are scaled to unit length. Those shorter than ``length``, from short
    texts, are divided by it instead, so little evidence stays little.
    """
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    norms = np.array([np.linalg.norm(ratios[r]) for r in rows])
    scales = 1 / np.maximum(norms, length)
    squares = (norms * scales) ** 2 + 1
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]] * scales[i]
            slope = labels[i] * (weights[rows[i]] @ values + bias) - 1
            step = min(max(duals[i] - slope / squares[i], 0.0), cost) - duals[i]
            if step:
                weights[rows[i]] += step * labels[i] * values
                bias += step * labels[i]
                duals[i] += step
    return np.append(weights, bias)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``slope`` and ``shift`` turn a margin into the log odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    length: float
    slope: float
    shift: float

    def margin(self, slots: np.ndarray) -> float:
        values = self.ratios[slots]
        return float(self.weights[slots] @ values / max(np.linalg.norm(values), self.length) + self.weights[-1])

    def score(self, text: str | Column) -> Column:
        """Probability (0 to 1) that a text has label 1; null and empty texts are scored by the bias alone."""

        def run(column: pa.Array) -> pa.Array:
            margins = np.array([self.margin(slots) for slots in text_features(column)])
            return pa.array(1 / (1 + np.exp(-(self.slope * margins + self.shift))), pa.float64())

        run.__annotations__ = {"column": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "double")(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through held-back margins, by Newton steps with a weak prior."""
    x, y, at = np.column_stack([margins, np.ones(len(margins))]), (labels > 0).astype(float), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` (doc_id, text) whose id ``labels`` (doc_id, ``label`` 0 or 1) marks.

    At most ``max_rows`` labelled ids are used, those with the least hash; that
    bounds what is broadcast and collected. Null labels are skipped. Without
    rows of both classes every text scores 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = marked.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)

    def featured(column: pa.Array) -> pa.Array:
        return pa.array([slots.tobytes() for slots in text_features(column)], pa.binary())

    featured.__annotations__ = {"column": pa.Array, "return": pa.Array}
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "_label", F.arrow_udf(featured, "binary")(F.col("text").cast("string")).alias("slots"))
    table = rows.toArrow().sort_by("_id")
    slots = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("slots")]
    signs = np.array(table.column("_label").to_pylist(), dtype=float) * 2 - 1
    if len(set(signs)) < 2:
        return QualityModel(np.zeros(SLOTS), np.zeros(SLOTS + 1), 1.0, 1.0, 0.0)

    def fitted(use: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        counts, chosen_rows = {1: np.ones(SLOTS), -1: np.ones(SLOTS)}, np.flatnonzero(use)
        for i in chosen_rows:
            counts[signs[i]][slots[i]] += 1
        ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
        length = max(float(np.median([np.linalg.norm(ratios[slots[i]]) for i in chosen_rows])), 1e-12)
        return ratios, fit_hinge([slots[i] for i in chosen_rows], signs[chosen_rows], ratios, length), length

    held_back = np.arange(len(signs)) % 5 == 0
    trial = QualityModel(*fitted(~held_back), 1.0, 0.0)
    slope, shift = _calibrate(np.array([trial.margin(slots[i]) for i in np.flatnonzero(held_back)]), signs[held_back])
    return QualityModel(*fitted(np.ones(len(signs), bool)), slope, shift)
