import zlib
from collections import defaultdict

import numpy as np
import pytest

from hirescope.llm import jobs, packing


@pytest.fixture(scope="module")
def encoder():
    from tokenizers import Tokenizer
    return Tokenizer.from_str(jobs.default_tokenizer())


def check_packing(docs, rows, encoder, length=1024):
    """Pieces restore every document's ids and fill their sequences without gaps; returns the padded share."""
    expected = defaultdict(int)
    for doc_id, text in docs:
        expected[doc_id, np.array(encoder.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()] += 1
    pieces, sequences = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        pieces[r.doc_id][r.start].append(bytes(r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for (doc_id, ids), n in expected.items():
        for start in range(0, len(ids) // 4, length):
            assert pieces[doc_id][start].count(ids[4 * start:4 * (start + length)]) >= n
    assert sum(r.length for r in rows) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
    return 1 - sum(r.length for r in rows) / (length * len(sequences))


def test_special_tokens_have_their_own_ids(spark, encoder):
    docs = spark.createDataFrame([(1, "one<|endoftext|>two"), (2, "<|endoftext|>")], "doc_id long, text string")
    rows = packing.pack_documents(docs, jobs.default_tokenizer()).collect()
    check_packing([(r.doc_id, r.text) for r in docs.collect()], rows, encoder)
    assert {r.doc_id: r.doc_tokens for r in rows} == {1: 4, 2: 2}


def test_first_fit_decreasing_matches_a_plain_scan():
    sizes = np.random.default_rng(2).integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    free = []
    for i in np.argsort(-sizes, kind="stable"):
        k = next((k for k, f in enumerate(free) if f >= sizes[i]), len(free))
        if k == len(free):
            free.append(100)
        assert (bins[i], offsets[i]) == (k, 100 - free[k])
        free[k] -= sizes[i]
