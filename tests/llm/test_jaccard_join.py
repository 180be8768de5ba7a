import re

import numpy as np

from hirescope.llm import jaccard_join as J


def shingle_texts(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute(docs, words, percent):
    """Size and smallest reachable doc_id per row, comparing every two documents that share a shingle."""
    sets = [shingle_texts(t, words) for _, t in docs]
    where, label = {}, list(range(len(docs)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in where.get(x, ())}:
            both = len(s & sets[j])
            if root(i) != root(j) and 100 * both >= percent * len(s | sets[j]):
                label[root(i)] = root(j)
        for x in s:
            where.setdefault(x, []).append(i)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id if doc_id is not None else -1, len(s), least.get(root(i), -1)) for i, ((doc_id, _), s) in enumerate(zip(docs, sets)))


def found(docs, words=4, percent=85):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id if r.component_id is not None else -1)
                  for r in J.similar_groups(docs, words, percent).collect())


def test_near_copies_of_all_lengths(spark):
    """Made-up texts of 1 to 400 words, each with edited copies around the threshold."""
    rng = np.random.default_rng(3)
    docs = []
    for length in [*range(1, 60), 80, 120, 200, 400]:
        base = [f"w{x}" for x in rng.integers(0, 5000, length)]
        for edits in (0, 1, 1, 2, 3, 5):
            copy = list(base)
            for at in rng.integers(0, length, min(edits, length)):
                copy[at] = f"v{rng.integers(0, 5000)}"
            docs.append((len(docs), " ".join(copy)))
    for words, percent in ((4, 85), (1, 80), (5, 80)):
        assert found(spark.createDataFrame(docs, "doc_id long, text string"), words, percent) == brute(docs, words, percent)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(5)
    for size in [*range(2, 80), 150, 500, 3000] * 4:
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        change = rng.integers(0, J.allowed_difference(2 * len(a), 85) + 1)
        gone, new = change // 2, change - change // 2
        b = np.unique(np.concatenate((rng.permutation(a)[gone:], rng.integers(0, 2**63, new, dtype=np.uint64))))
        both = len(np.intersect1d(a, b))
        if len(b) and 100 * both >= 85 * (len(a) + len(b) - both) and not np.array_equal(a, b):
            assert len(np.intersect1d(J.set_keys(a, 85), J.set_keys(b, 85)))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(J, "BLOCK_DOCUMENTS", 5)
    monkeypatch.setattr(J, "BLOCK_SHINGLES", 400)
    base = [f"w{i}" for i in range(100)]
    docs = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:])) for i in range(40)]
    assert found(spark.createDataFrame(docs, "doc_id long, text string")) == brute(docs, 4, 85)
