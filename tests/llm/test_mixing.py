import re
from collections import Counter

from pyspark.sql import functions as F

from hirescope.llm import mixing


def targets(sizes):
    """Targets by repeated sharing of what is over, as a plain loop."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return out


def check_mix(docs, near):
    rows = mixing.taken_words(mixing.mix_sources(docs)).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    given = docs.collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in rows) == Counter((r.doc_id, r.source, words(r.text)) for r in given)
    sizes = Counter()
    for r in given:
        sizes[r.source] += words(r.text)
    wanted, taken = targets(sizes), Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6 * max(1, r.target)
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    for s, n in wanted.items():
        assert abs(taken[s] - n) <= max(near * n, mixing.BLOCK_WORDS)


def test_permutation(spark):
    for size in (1, 2, 3, 5, 7, 12, 101, 1000):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit("k")).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(size))
