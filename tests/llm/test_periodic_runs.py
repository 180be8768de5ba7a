import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from hirescope.llm import jobs, periodic_runs


def brute_force(words):
    """Every maximal run, by trying all periods."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            # The same stretch with a smaller period was found before.
            if length >= max(6, 4 * q) and not any(q % p == 0 and (start, length, p) in found for p in range(1, q)):
                found[start, length, q] = True
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_all_periods():
    rng = random.Random(1)
    for trial in range(1500):
        words = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):  # add loops
            at, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
            words[at:at] = [rng.randrange(4) for _ in range(period)] * rng.randrange(3, 7)
        assert periodic_runs.find_runs(np.array(words, dtype=np.int64)) == brute_force(words), words


@pytest.mark.parametrize("period", [1, 2, 777, 50_000])
def test_very_long_runs(period):
    words = np.concatenate(([-1], np.arange(300_000) % period, [-2]))
    assert periodic_runs.find_runs(words) == [(1, 300_000, period)]


def test_table(spark):
    """Made-up texts with nulls, repeats and clashing column names."""
    texts = [None, "", " \n ", "a b c", "go " * 7, "go " * 7, "x y " * 4 + "end", "a " * 8 + "b " * 12 + "  z", "one two three"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in jobs.periodic_documents(frame).collect():
        words = (texts[row.doc_id] or "").encode().split()
        runs = brute_force(words)
        assert row.n_runs == len(runs) and row.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == top
        assert row.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert row.collapsed_sha256 == sha(left)
    assert periodic_runs.collapse_runs(frame.where("doc_id > 99")).collect() == []
