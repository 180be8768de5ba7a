"""Language identification with a string kernel.

Two texts are as similar as the share of one- to three-byte sequences that
occur in both (presence, not counts): k(x, y) = |X and Y| / sqrt(|X| |Y|), the
blended-spectrum kernel. Kernel ridge regression, one language against the
rest, is fitted through a few landmark texts (Nystroem approximation).
Sequences are hashed into WIDTH places.

A text's scores are its presence vector times the landmarks' presence vectors
times the regression weights. The last two factors are the same for every
text, so they are multiplied once, and a batch of texts is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import balanced_sample

WIDTH = 1 << 16
#: Texts drawn for each language to fit the regression, and how many of all of them are landmarks.
TRAIN_PER_LANGUAGE = 500
LANDMARKS = 240
UNKNOWN = "und"
BATCH = 64

# ASCII letters in lower case; other ASCII characters become a space, other bytes stay.
_LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalpha() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def presence(data: bytes) -> np.ndarray:
    """A 0/1 byte per hash place: the sequences of one to three bytes that occur in the text."""
    out = np.zeros(WIDTH, dtype=np.uint8)
    raw = np.frombuffer(data.translate(_LETTERS), dtype=np.uint8).astype(np.uint32)
    code = raw
    for size in (1, 2, 3):
        if len(raw) >= size:
            if size > 1:
                code = (code[:-1] << np.uint32(8)) + raw[size - 1:]
            out[((code + np.uint32(size << 28)) * np.uint32(2654435761)) >> np.uint32(16)] = 1
    return out


def has_letter(data: bytes) -> bool:
    """Whether the text holds any letter of any script."""
    if data.translate(_LETTERS, bytes(range(128, 256))).strip(b" "):
        return True
    return any(map(str.isalpha, data.decode("utf-8", "ignore")))


@dataclass
class LanguageModel:
    """One column of ``weights`` per language of ``names``."""

    names: list[str]
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Regression outputs, about 1 for a text of the language and -1 for others. x: one presence row per text."""
        x = x.astype(np.float32)
        return (x @ self.weights) / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


def _unit(bits: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1 from packed bits."""
    x = np.unpackbits(bits, axis=1).astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


def fit(bits: np.ndarray, names: np.ndarray, landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel:
    """bits: one packed presence row per text, shuffled; names: their languages."""
    classes = sorted(set(names))
    # Landmarks take turns over the languages, so that a rare language has some.
    turn = np.empty(len(names), dtype=np.int64)
    for c in classes:
        own = np.flatnonzero(names == c)
        turn[own] = np.arange(len(own))
    marks = _unit(bits[np.argsort(turn, kind="stable")[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    z = np.concatenate([_unit(bits[i:i + BATCH]) @ marks.T for i in range(0, len(bits), BATCH)]) @ root
    y = np.where(names[:, None] == np.array(classes), 1.0, -1.0)
    # Languages weigh the same however many texts were drawn.
    share = 1 / np.array([np.count_nonzero(names == n) for n in names])[:, None]
    beta = np.linalg.solve((z * share).T @ z + ridge * np.eye(z.shape[1]), (z * share).T @ y)
    return LanguageModel(classes, (marks.T @ (root @ beta).astype(np.float32)))


def train_language_model(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each non-null ``lang``; None if there are none.

    docs: doc_id, text, lang. Only presence bits of the drawn texts, 8 KB each, reach the driver.
    """
    rows = balanced_sample(docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
                           .where("text is not null and lang is not null"), "doc_id", "lang", per_language)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence(t.as_py())).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(bits, pa.binary())],
                                             names=["doc_id", "lang", "bits"])

    got = rows.mapInArrow(extract, "doc_id long, lang string, bits binary").toPandas()
    if not len(got):
        return None
    got = got.sort_values("doc_id")
    return fit(np.stack([np.frombuffer(b, dtype=np.uint8) for b in got.bits]), got.lang.to_numpy())


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0; so is every text without a model.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = [t.as_py() or b"" for t in part.column("text")]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                known = [i for i, t in enumerate(texts) if model and has_letter(t)]
                if known:
                    out = model.scores(np.stack([presence(texts[i]) for i in known]))
                    for i, k, s in zip(known, out.argmax(1), out.max(1)):
                        names[i], scores[i] = model.names[k], float(np.clip((s + 1) / 2, 0, 1))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(predict, "doc_id long, lang_pred string, score double")
