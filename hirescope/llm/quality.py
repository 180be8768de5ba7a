"""Document quality: counted text rules and a calibrated n-gram classifier.

The classifier is a logistic regression on the relative frequencies of hashed
words, word pairs and three-byte sequences. It is trained on a bounded sample
of labelled documents; its scores are turned into probabilities on rows kept
out of training (Platt scaling), weighted to the class mix of all labelled
documents, so a probability means the same for any sample size. Scoring reads every whole text in Arrow
batches inside the tasks that scan the table, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import IS_SPACE, window_hashes, word_hashes
from .sampling import balanced_sample, unit_hash

WIDTH_BITS = 12
WIDTH = 1 << WIDTH_BITS
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
#: Labelled documents drawn for each class to train the classifier.
TRAIN_PER_CLASS = 1500
FEATURES_AT_ONCE = 1024

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def features(data: bytes, words: np.ndarray) -> np.ndarray:
    """Relative frequencies: hashed words and word pairs, then hashed three-byte sequences."""
    out = np.zeros(2 * WIDTH, dtype=np.float32)
    shift = np.uint64(64 - WIDTH_BITS)
    if len(words):
        grams = np.concatenate((words, window_hashes(words, 2))) >> shift
        out[:WIDTH] = np.bincount(grams.astype(np.int64), minlength=WIDTH) / len(grams)
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    if len(raw) > 2:
        code = (raw[:-2] << np.uint32(16)) + (raw[1:-1] << np.uint32(8)) + raw[2:]
        code = (code * np.uint32(2654435761)) >> np.uint32(32 - WIDTH_BITS)
        out[WIDTH:] = np.bincount(code, minlength=WIDTH) / len(code)
    return out


@dataclass
class QualityModel:
    """Weights per feature; ``slope`` and ``shift`` turn the raw score into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * (x @ self.weights + self.bias) + self.shift)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_line(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a weighted one-variable logistic regression, by Newton steps with a small ridge."""
    weight = weight / weight.mean()
    x = np.stack((score, np.ones(len(score))), 1)
    # Smoothed targets keep the slope finite when the classes are fully apart.
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ w)
        grad = x.T @ (weight * (p - target)) + 1e-3 * (w - [1.0, 0.0])
        w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), grad)
    return (float(w[0]), float(w[1])) if np.isfinite(w).all() and w[0] > 0 else (1.0, 0.0)


def fit(x: np.ndarray, y: np.ndarray, held_out: np.ndarray, weight: np.ndarray, steps: int = 300) -> QualityModel | None:
    """Logistic regression by accelerated gradient steps; None unless both classes occur.

    weight: how many labelled documents each row stands for when scores are turned into probabilities.
    """
    train, width = np.flatnonzero(~held_out), x.shape[1]
    if len(set(y[train])) < 2:
        return None
    t = y[train].astype(np.float32)
    centre, scale = np.zeros(width, dtype=np.float32), np.zeros(width, dtype=np.float32)
    # Weights are sums over training rows, so the steps only need the products of each two rows. These are added
    # up over a few features at a time, which keeps the features themselves in half precision.
    products = np.zeros((len(train), len(train)), dtype=np.float32)
    for at in range(0, width, FEATURES_AT_ONCE):
        some = slice(at, at + FEATURES_AT_ONCE)
        z = x[train, some].astype(np.float32)
        centre[some], scale[some] = z.mean(0), 1 / (z.std(0) + 1e-4)
        z -= centre[some]
        z *= scale[some]
        products += z @ z.T
    share = np.where(t > 0, 0.5 / t.mean(), 0.5 / (1 - t.mean())).astype(np.float32) / len(t)
    w = np.zeros(len(train) + 1, dtype=np.float32)  # one factor per row, and the bias
    ahead, before = w.copy(), w.copy()
    rate = 4 / (1 + float(np.trace(products)) / len(t))
    for i in range(steps):
        slope = share * (_sigmoid(products @ ahead[:-1] + ahead[-1]) - t)
        w = ahead - rate * (np.append(slope, slope.sum()) + 1e-3 * ahead)
        ahead, before = w + i / (i + 3) * (w - before), w
    weights = np.zeros(width, dtype=np.float32)
    for at in range(0, width, FEATURES_AT_ONCE):
        some = slice(at, at + FEATURES_AT_ONCE)
        z = x[train, some].astype(np.float32)
        weights[some] = (w[:-1] @ z - w[:-1].sum() * centre[some]) * scale[some] ** 2
    model = QualityModel(weights, float(w[-1] - centre @ weights), 1.0, 0.0)
    rest = np.flatnonzero(held_out) if len(set(y[held_out])) == 2 else train
    score = np.concatenate([x[rows].astype(np.float32) @ weights for rows in np.array_split(rest, 1 + len(rest) // 256)])
    model.slope, model.shift = _fit_line(score + model.bias, y[rest].astype(float), weight[rest])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> QualityModel | None:
    """Fit on about ``per_class`` labelled documents of each class; a fifth of them only calibrates.

    docs: doc_id, text. labels: doc_id, quality (1 good, 0 bad; null rows are left out).
    Only the fixed-width feature vectors of the sample reach the driver.
    """
    # Bounded by per_class, so the texts need no shuffle.
    drawn = balanced_sample(labels.select("doc_id", "quality").where("quality in (0, 1)"),
                            "doc_id", "quality", per_class, weight="weight")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")) \
        .join(F.broadcast(drawn), "doc_id")
    rows = rows.select("text", "quality", "weight", (unit_hash("doc_id", seed=7) < 0.2).alias("held_out"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, y, weight, out in zip(*(batch.column(i).to_pylist() for i in range(4))):
                x = features(text, word_hashes(text)).astype(np.float16).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x]), pa.array([y], pa.int32()), pa.array([weight]), pa.array([out])],
                                                 names=["x", "y", "weight", "held_out"])

    got = rows.mapInArrow(extract, "x binary, y int, weight double, held_out boolean").toArrow()
    if not got.num_rows:
        return None
    y, weight, held_out = (got.column(name).to_numpy() for name in ("y", "weight", "held_out"))
    x = np.empty((len(y), 2 * WIDTH), dtype=np.float16)
    for i, row in enumerate(got.column("x")):
        x[i] = np.frombuffer(row.as_buffer(), dtype=np.float16)
    del got
    return fit(x, y, held_out.astype(bool), weight)


def measure(data: bytes) -> tuple[tuple[int, ...], np.ndarray]:
    """The five counts of MEASURES for one text, and its word hashes."""
    raw = np.frombuffer(data, dtype=np.uint8)
    words = word_hashes(data)
    chars = int(np.count_nonzero((raw & 0xC0) != 0x80) - np.count_nonzero(IS_SPACE[raw]))
    lines, seen, repeated = data.split(b"\n"), set(), 0
    if len(lines) > 1:
        for line in lines:
            if line in seen:
                repeated += bool(line.split(None, 1))
            else:
                seen.add(line)
    triples = window_hashes(words, 3)
    order = np.argsort(triples, kind="stable")
    same = np.diff(triples[order]) == 0
    twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(triples) else order
    covered = np.zeros(len(words) + 2, dtype=bool)
    for i in range(3):
        covered[twice + i] = True
    return (len(words), chars, int(np.count_nonzero(SYMBOLS[raw])), repeated, int(covered.sum())), words


def judge_quality(docs: DataFrame, model: QualityModel | None, min_words: int = MIN_WORDS,
                  max_repeated_percent: int = MAX_REPEATED_PERCENT, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Every input row as the struct ``row``, with its counts and verdict.

    Adds the MEASURES columns, base_failed (too few words, or more than the
    given percentage of them in repeated three-word windows), quality_score
    (the classifier's probability of a good document; null without a model)
    and kept. A null text counts as empty and fails. Input columns keep their
    names inside ``row``, so they cannot clash with the new ones.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, chances = [], []
            for value in batch.column("text"):
                text = value.as_py() or b""
                count, words = measure(text)
                counts.append(count)
                chances.append(float(model.probability(features(text, words))) if model else None)
            n = np.array(counts, dtype=np.int64).reshape(-1, 5)
            failed = (n[:, 0] < min_words) | (100 * n[:, 4] > max_repeated_percent * n[:, 0])
            good = np.array([c is None or c >= min_probability for c in chances], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(n[:, i]) for i in range(5)), pa.array(failed),
                 pa.array(chances, pa.float64()), pa.array(~failed & good)],
                names=["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "quality_score", "kept"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {MEASURES}, " \
             "base_failed boolean, quality_score double, kept boolean"
    return rows.mapInArrow(score, schema)
