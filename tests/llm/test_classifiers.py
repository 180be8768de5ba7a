import re
import zlib
from collections import Counter

import numpy as np

from hirescope.llm import  masked_lm, quality


def measures(text):
    """Word and line counts by plain string steps."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def check_quality(rows):
    for r in rows:
        n = measures(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)


def test_quality_probability_is_the_same_for_small_and_large_samples(spark):
    # Made-up texts, six good ones for each bad one, whose words tell the class only roughly.
    rng = np.random.default_rng(5)
    good = np.arange(4200) % 7 > 0
    texts = [" ".join(np.where(rng.random(8) < (0.6 if g else 0.4), "clear", "murky")) for g in good]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    for per_class in (300, 5000):
        judged = quality.judge_quality(docs, quality.train_quality_model(docs, labels, per_class))
        assert abs(np.mean([r.quality_score for r in judged.collect()]) - 6 / 7) < 0.06


def test_masked_model_prefers_known_contexts(spark):
    # Made-up sentences in which every word follows from its neighbours, and the same words shuffled.
    rng = np.random.default_rng(4)
    lines = ["red fox runs over green hills today", "old man walks with blue dogs home", "cold rain falls from grey clouds often"]
    texts = [" ".join(lines[k] for k in rng.integers(0, 3, 60)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    network, counts = masked_lm.train_window_network(docs), masked_lm.count_words(docs)
    mixed = [" ".join(rng.permutation(t.split())) for t in texts[:10]]
    rows = masked_lm.score_documents(spark.createDataFrame(list(enumerate(texts[:10] + mixed)), "doc_id long, text string"), network, counts).collect()
    scores = {r.doc_id: r.mean_log_likelihood for r in rows}
    assert min(scores[i] for i in range(10)) > max(scores[i] for i in range(10, 20)) + 0.5


def test_masked_scores_equal_plain_sums(spark, monkeypatch):
    # Made-up texts, one of them twice; only three words are sent to every task, so most counts are joined in.
    monkeypatch.setattr(masked_lm, "FREQUENT_WORDS", 3)
    texts = ["a b a c d", "a a b e", "", None, "f g h a b c", "c d"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    network = masked_lm.WindowNetwork()
    known = Counter(w for t in [*texts, texts[0]] for w in (t or "").split())
    hashed = {w: masked_lm.word_hashes(w.encode())[0] for w in [*known, "new"]}
    code = {w: int(masked_lm.code_of(np.array([h]))[0]) for w, h in hashed.items()}

    def expected(text):
        words = (text or "").split()
        if not words:
            return 0.0
        line, places = masked_lm.joined([np.array([code[w] for w in words], dtype=np.int32)])
        sizes = [1 + sum(n + 1 for v, n in known.items() if code[v] == code[w]) for w in words]
        return sum(network.log_probability(line, places)) + sum(np.log((known[w] + 1) / s) for w, s in zip(words, sizes))

    asked = docs.union(spark.createDataFrame([(9, "a new d")], docs.schema))
    rows = masked_lm.score_documents(asked, network, masked_lm.count_words(docs)).collect()
    assert sorted(r.doc_id for r in rows) == [0, 0, 1, 2, 3, 4, 5, 9]
    for r in rows:
        text = "a new d" if r.doc_id == 9 else texts[r.doc_id]
        assert r.n_words == len((text or "").split())
        assert abs(r.log_likelihood - expected(text)) < 1e-3


def test_masked_probabilities_sum_to_one():
    network = masked_lm.WindowNetwork()
    line, places = masked_lm.joined([np.arange(7, dtype=np.int32)])
    total = 0
    for word in range(masked_lm.CODES):
        line[places[3]] = word
        total += np.exp(network.log_probability(line, places[3:4])[0])
    assert abs(total - 1) < 1e-3
