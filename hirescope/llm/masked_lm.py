"""Scoring of documents by a masked language model with a small window network.

Every word is predicted from the three words on either side. Words are hashed
into 4096 codes; a code is predicted in two steps, its group and its place in
the group, so a prediction costs two small softmaxes. A third step gives the
word's share of its code, from counts of every word of the corpus, so a rare
word doesn't pass for a frequent one with the same code. The sum of the log
probabilities of all words, each hidden in turn, is the pseudo-likelihood of a
document: fluent text scores higher per word than noise.

Training covers every word of all documents, each hidden once. Documents are
dealt into groups by a hash of their id. A copy of the network is trained on
each group, and the copies are averaged by their number of words. Groups are
divided over a few such rounds. They don't depend on how the input is
partitioned, so neither does the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import as_table
from .hashing import word_hashes

GROUP_BITS = 6
GROUPS = 1 << GROUP_BITS
CODES = GROUPS * GROUPS
SIDE = 3
EMBEDDING, HIDDEN = 16, 32
ROUNDS = 3
BATCH = 4096
#: Documents in one group on average, and words that are shuffled together before they are trained on.
GROUP_DOCUMENTS = 2500
WORDS_AT_ONCE = 8 * BATCH
#: Words counted together in a task before they are shuffled.
COUNTED_AT_ONCE = 1 << 21
#: The most frequent words go to every task (4 MB); the counts of all others are joined in.
FREQUENT_WORDS = 1 << 18
RATE = 0.1
FAN_IN = 32
#: Bound of a score before it becomes a probability, so that none overflows.
MOST = 60.0

_SHAPES = {"embedding": (CODES + 1, EMBEDDING), "mixing": (2 * SIDE * EMBEDDING + 1, HIDDEN),
           "group": (HIDDEN + 1, GROUPS), "member": (GROUPS, HIDDEN + 1, GROUPS)}
_ONES = np.ones(GROUPS, dtype=np.float32)
_AROUND = np.array([i for i in range(-SIDE, SIDE + 1) if i])
_SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())


def code_of(words: np.ndarray) -> np.ndarray:
    """The codes of hashed words."""
    return (words >> np.uint64(64 - 2 * GROUP_BITS)).astype(np.int32)


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All codes in one array, with borders that keep windows inside a text, and the places of the words."""
    border = np.full(SIDE, CODES, dtype=np.int32)
    line = np.concatenate([border, *(x for t in texts for x in (t, border))])
    return line, np.flatnonzero(line != CODES)


class WindowNetwork:
    """Weights in one flat array, with named views into it."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.random.default_rng(0).normal(0, 0.05, _SIZE).astype(np.float32) if weights is None else weights.copy()
        self.part = self._views(self.weights)

    @staticmethod
    def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
        out, at = {}, 0
        for name, shape in _SHAPES.items():
            out[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        return out

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one = np.ones((len(around), 1), dtype=np.float32)
        x = np.hstack((self.part["embedding"][around].reshape(len(around), -1), one))
        return x, np.hstack((np.tanh(x @ self.part["mixing"]), one))

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        np.exp(np.clip(z, -MOST, MOST, out=z), out=z)
        z /= (z @ _ONES)[:, None]
        return z

    @staticmethod
    def _log_chance(z: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Log of the softmax of each row at its chosen column."""
        np.clip(z, -MOST, MOST, out=z)
        own = z[np.arange(len(z)), chosen]
        return own - np.log(np.exp(z, out=z) @ _ONES)

    def log_probability(self, line: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each word at ``places``, given the words around it."""
        out = np.empty(len(places), dtype=np.float32)
        for at in range(0, len(places), 2 * BATCH):
            own = places[at:at + 2 * BATCH]
            target = line[own]
            order = np.argsort(target, kind="stable")
            target = target[order]
            _, h = self._hidden(line[own[order, None] + _AROUND])
            group, member = target >> GROUP_BITS, target & (GROUPS - 1)
            got = self._log_chance(h @ self.part["group"], group)
            ends = np.searchsorted(group, np.arange(GROUPS + 1))
            for g in np.flatnonzero(np.diff(ends)):
                a, b = ends[g], ends[g + 1]
                got[a:b] += self._log_chance(h[a:b] @ self.part["member"][g], member[a:b])
            out[at + order] = got
        return out

    def train(self, line: np.ndarray, places: np.ndarray, squares: np.ndarray) -> None:
        """One step for each batch of hidden words; ``squares`` keeps the summed squared slopes of each weight."""
        slopes = np.zeros_like(self.weights)
        part, total = self._views(slopes), self._views(squares)
        for at in range(0, len(places), BATCH):
            own = places[at:at + BATCH]
            own = own[np.argsort(line[own], kind="stable")]
            target, around = line[own], line[own[:, None] + _AROUND]
            x, h = self._hidden(around)
            group, member, rows = target >> GROUP_BITS, target & (GROUPS - 1), np.arange(len(own))
            p = self._softmax(h @ self.part["group"])
            p[rows, group] -= 1
            part["group"][:] = h.T @ p
            back = p @ self.part["group"].T
            ends = np.searchsorted(group, np.arange(GROUPS + 1))
            used = np.flatnonzero(np.diff(ends))
            for g in used:
                a, b = ends[g], ends[g + 1]
                p = self._softmax(h[a:b] @ self.part["member"][g])
                p[np.arange(b - a), member[a:b]] -= 1
                part["member"][g] = h[a:b].T @ p
                back[a:b] += p @ self.part["member"][g].T
            back = back[:, :-1] * (1 - h[:, :-1] ** 2)
            part["mixing"][:] = x.T @ back
            deep = (back @ self.part["mixing"][:-1].T).reshape(-1, EMBEDDING)
            order = np.argsort(around.astype(np.uint16), axis=None, kind="stable")  # short numbers are sorted by their digits
            ordered = around.ravel()[order]
            first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            words = ordered[first]
            part["embedding"][words] = np.add.reduceat(deep[order], first)
            for name, rows in (("group", slice(None)), ("mixing", slice(None)), ("member", used), ("embedding", words)):
                slope = part[name][rows] / len(own)
                total[name][rows] += slope * slope
                self.part[name][rows] -= RATE * slope / np.sqrt(total[name][rows] + 1e-8)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def _added(models: DataFrame, tasks: int) -> DataFrame:
    """Sums of models in few rows: every level adds about FAN_IN models while they stream through a task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, name = 0, np.zeros(_SIZE, dtype=np.float32), 0
        for batch in batches:
            for name, words, weights in zip(*(batch.column(i) for i in range(3))):
                count += words.as_py()
                total += np.frombuffer(weights.as_buffer(), dtype=np.float32)
        if count:
            yield _model_row(name.as_py(), count, total)

    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        models = models.repartition(tasks, "task").sortWithinPartitions("task").mapInArrow(add, models.schema)
    return models


def _model_row(task: int, words: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([task]), pa.array([words]), pa.array([weights.astype(np.float32).tobytes()], pa.binary())],
                                      names=["task", "words", "weights"])


def train_window_network(docs: DataFrame, rounds: int = ROUNDS) -> WindowNetwork:
    """Train on every text of ``docs`` (doc_id, text). Texts that are null or have no word teach nothing."""
    network = WindowNetwork()
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    texts = _texts(docs).withColumn("task", F.pmod(F.xxhash64(F.lit(29), "doc_id"), F.lit(groups)))
    for turn in range(rounds):
        start = network.weights

        def fit(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            task, own, squares, chance, words = None, None, None, None, 0
            held: list[np.ndarray] = []

            def learn() -> None:
                line, places = joined(held)
                own.train(line, chance.permutation(places), squares)
                held.clear()

            for batch in batches:
                for group, text in zip(batch.column("task").to_pylist(), batch.column("text")):
                    if group != task:
                        if words:
                            learn()
                            yield _model_row(task, words, own.weights * np.float32(words))
                        task, words, own = group, 0, WindowNetwork(start)
                        squares, chance = np.full(_SIZE, 1e-4, dtype=np.float32), np.random.default_rng(group)
                        held.clear()
                    held.append(code_of(word_hashes(text.as_py())))
                    words += len(held[-1])
                    if sum(map(len, held)) >= WORDS_AT_ONCE:
                        learn()
            if words:
                learn()
                yield _model_row(task, words, own.weights * np.float32(words))

        # The order makes a repeated task train the same copies.
        part = texts.where(F.col("task") % rounds == turn).select("task", "doc_id", "text") \
            .repartition("task").sortWithinPartitions("task", "doc_id", F.xxhash64("text"))
        got = _added(part.mapInArrow(fit, "task long, words long, weights binary"), groups).collect()
        if got:
            total = sum(np.frombuffer(r.weights, dtype=np.float32).astype(np.float64) for r in sorted(got, key=lambda r: r.task))
            network = WindowNetwork((total / sum(r.words for r in got)).astype(np.float32))
    return network


@dataclass
class WordCounts:
    """How often each word occurs in a corpus: word (its hash) and n."""

    table: DataFrame
    frequent: np.ndarray
    frequent_n: np.ndarray
    #: Log of the occurrences of each code, with one more for each of its words and one for all unseen words.
    code_sizes: np.ndarray


def count_words(docs: DataFrame) -> WordCounts:
    """Count every word of all texts of ``docs`` (doc_id, text). The counts are stored in the shared folder."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                held.append(word_hashes(text.as_py()))
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    table = as_table(_texts(docs).select("text").mapInArrow(count, "word long, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = table.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    sizes = np.ones(CODES)
    for code, size in table.groupBy(F.shiftrightunsigned("word", 64 - 2 * GROUP_BITS)).agg(F.sum(F.col("n") + 1)).collect():
        sizes[code] += size
    return WordCounts(table, frequent["word"].to_numpy(), frequent["n"].to_numpy(), np.log(sizes))


def score_documents(docs: DataFrame, network: WindowNetwork, counts: WordCounts) -> DataFrame:
    """doc_id, n_words, log_likelihood and mean_log_likelihood for every row of ``docs``, from its whole text.

    log_likelihood sums the log probability of every word given its
    neighbours; a word that ``counts`` doesn't hold counts as one seen less
    than once. A text that is null or has no word has n_words 0,
    log_likelihood 0 and no mean. Repeated rows are returned as often as they
    occur; columns other than doc_id and text are ignored.
    """
    weights, frequent, sizes = network.weights, counts.frequent, counts.code_sizes
    gains = np.log(counts.frequent_n + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WindowNetwork(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [word_hashes(t.as_py()) for t in part.column("text")]
                n = np.array([len(t) for t in texts])
                words = np.concatenate(texts)
                code = code_of(words)
                line, places = joined(np.split(code, np.cumsum(n)[:-1]))
                owner, words = np.repeat(np.arange(len(n)), n), words.view(np.int64)
                chance, rare = np.zeros(len(words)), np.ones(len(words), dtype=bool)
                if len(words):
                    chance = model.log_probability(line, places) - sizes[code]
                if len(frequent):
                    found = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
                    rare = frequent[found] != words
                    chance += np.where(rare, 0, gains[found])
                # Each list starts with the key of its document, so none is empty, followed by the words to look up.
                ends = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=len(n)) + 1)))
                look_up = np.empty(ends[-1], dtype=np.int64)
                first = np.zeros(ends[-1], dtype=bool)
                first[ends[:-1]] = True
                look_up[first], look_up[~first] = part.column("key").to_numpy(), words[rare]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(n), pa.array(np.bincount(owner, chance, len(n))),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(look_up))],
                    names=["doc_id", "key", "n_words", "known", "look_up"])

    scored = _texts(docs).withColumn("key", F.xxhash64("doc_id", "text")) \
        .mapInArrow(score, "doc_id long, key long, n_words long, known double, look_up array<long>")
    first = F.col("place") == 0
    rows = scored.select("doc_id", "key", "n_words", "known", F.posexplode("look_up").alias("place", "word")) \
        .select("doc_id", "key", "word", first.alias("first"), *(F.when(first, F.col(c)).alias(c) for c in ("n_words", "known")))
    gain = F.when(F.col("first"), 0.0).otherwise(F.log(F.coalesce("n", F.lit(0)) + 1))
    total = F.col("known") + F.col("gain") / F.col("copies")
    return rows.join(counts.table, "word", "left").groupBy("doc_id", "key").agg(
        F.count_if("first").alias("copies"), F.max("n_words").alias("n_words"), F.max("known").alias("known"), F.sum(gain).alias("gain")) \
        .select("doc_id", "n_words", total.alias("log_likelihood"),
                F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"),
                F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")
