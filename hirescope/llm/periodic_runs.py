"""Runs of words that repeat with a fixed period, as in loops and copied boilerplate.

Runs are found by seed and extend. A run of period q that lasts four periods
matches itself over at least 3q words when moved by q words. Periods are taken
in bands from b to 2b - 1, and windows of 3b words are indexed in each: a run
is longer than its period by such a window, so the next place where the window
occurs again is exactly one period on. Only these pairs of neighbouring
occurrences are extended, along the diagonal of their distance. The furthest
word covered on each diagonal is kept, so later seeds of the same run cost
nothing. A text of n words takes about n log n steps, however often it
repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import mix

#: A run lasts at least this many periods, and this many words.
MIN_PERIODS = 4
MIN_WORDS = 6
TEXTS_AT_ONCE = 256

SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, longest int, collapsed string"


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal."""
    most, at, step = min(len(a), len(b)), 0, 16
    while at < most:
        different = a[at:min(at + step, most)] != b[at:min(at + step, most)]
        if different.any():
            return at + int(different.argmax())
        at, step = at + step, 2 * step
    return most


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run, by start and then period.

    words: one number per word, equal for equal words.
    """
    n, runs = len(words), []
    hashes = mix(words.astype(np.uint64) + np.uint64(1))  # of windows of ``band`` words
    band, places = 1, np.arange(n)
    while MIN_PERIODS * band <= n:
        # A run of period q matches itself over (MIN_PERIODS - 1) * q words or more, and over MIN_WORDS - q.
        twice = mix(hashes[:-band] * np.uint64(3) + hashes[band:]) if band < n else hashes[:0]
        window = max((MIN_PERIODS - 1) * band, MIN_WORDS - band)
        if window == 3 * band:
            seeds = mix(twice[:n - window + 1] * np.uint64(5) + hashes[2 * band:][:n - window + 1])
        else:
            seeds = hashes[:max(0, n - window + 1)].copy()
            for i in range(1, window):
                seeds = mix(seeds * np.uint64(5) + hashes[i:][:len(seeds)])
        # A window that occurs once holds no longer one that occurs twice.
        places = places[places < len(seeds)]
        order = places[np.argsort(seeds[places], kind="stable")]
        same = seeds[order[:-1]] == seeds[order[1:]]
        first, lag = order[:-1][same], np.diff(order)[same]
        places = np.union1d(first, order[1:][same])
        if not len(places):
            break
        fits = (lag >= band) & (lag < 2 * band)
        first, lag = first[fits], lag[fits]
        by_lag = np.lexsort((first, lag))
        first, lag = first[by_lag], lag[by_lag]
        # Neighbouring seeds of one diagonal belong to the same match.
        fresh = np.ones(len(first), dtype=bool)
        fresh[1:] = (np.diff(first) != 1) | (np.diff(lag) != 0)
        covered: dict[int, int] = {}
        for at, period in zip(first[fresh].tolist(), lag[fresh].tolist()):
            if at < covered.get(period, 0):
                continue
            end = at + _matching(words[at:], words[at + period:])
            start = at - _matching(words[:at][::-1], words[:at + period][::-1])
            covered[period] = end
            length = end + period - start
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.append((start, length, period))
        hashes, band = twice, 2 * band
    return sorted(runs, key=lambda r: (r[0], r[2]))


def strongest(runs: list[tuple[int, int, int]]) -> int | None:
    """Place of the run that lasts most periods; ties go to the first in the list."""
    best = None
    for i, (_, length, period) in enumerate(runs):
        if best is None or length * runs[best][2] > runs[best][1] * period:
            best = i
    return best


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and cut each to one period.

    docs: doc_id, text; other columns are ignored. Words are separated by
    spaces, tabs and line breaks. A null text has no words. Repeated rows
    return as often as they occur, an empty table gives an empty result.

    Returns doc_id, n_words, runs (start, length and period in words, sorted by
    start and then period), longest (place in runs of the one that lasts most
    periods, from 0; null without runs) and collapsed: the words left when each
    run keeps its first period, joined by single spaces.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                counts, found, longest, texts = [], [], [], []
                for text in part.column("text").to_pylist():
                    words = (text or b"").split()  # bytes are split at the six ASCII space characters only
                    numbers: dict[bytes, int] = {}
                    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
                    drop = np.zeros(len(words) + 1, dtype=np.int64)
                    for start, length, period in runs:
                        drop[start + period] += 1
                        drop[start + length] -= 1
                    if runs:
                        words = [words[i] for i in np.flatnonzero(np.cumsum(drop)[:-1] == 0).tolist()]
                    counts.append(len(drop) - 1)
                    found.append([dict(start=s, length=n, period=p) for s, n, p in runs])
                    longest.append(strongest(runs))
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, run_type),
                     pa.array(longest, pa.int32()), pa.array(texts, pa.string())],
                    names=["doc_id", "n_words", "runs", "longest", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id {key}, {SCHEMA}")
