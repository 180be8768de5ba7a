"""Near-duplicate vectors through navigable small-world graphs.

Vectors of a label are dealt into shards, and each shard gets a hierarchical
graph in which every vector points to some near and diverse neighbours. All
vectors of the label are then looked up in every shard: a beam of candidates
moves from the sparse upper layers to the nearest vectors, and links are
followed from there as long as vectors are near enough. A part of the queries
is also compared with the whole shard, more of them where links are rare. While
the search misses too many links of these audited queries, the beam is widened;
at the width of the shard it is a full comparison.

Searches run in numpy for many queries at a time. Equal vectors count as one
until the end. Every link is confirmed with double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable
from .components import components

LEAST_COSINE = 0.98
SHARD_VECTORS = 8192
NEIGHBOURS = 16
BEAM = 32
LEAST_RECALL = 0.98
#: Audited queries that must have links before an audit of part of the queries is trusted.
LINKED_AUDITS = 100
QUERIES = 256
STEP = 4


class SmallWorldGraph:
    """A hierarchical navigable small-world graph over the rows of ``unit``, which have length 1.

    Rows are in random order: layer k holds the first n / 16^k rows.
    """

    def __init__(self, unit: np.ndarray, layers: list[np.ndarray] | None = None):
        self.unit = unit
        self.layers = layers if layers is not None else []
        if layers is None:
            sizes = [len(unit)]
            while sizes[-1] > 4 * NEIGHBOURS:
                sizes.append(-(-sizes[-1] // 16))
            for size in reversed(sizes):  # from the top, so that lower layers can be entered
                self.layers.append(np.full((size, 2 * NEIGHBOURS), -1, dtype=np.int32))
                self._fill(len(self.layers) - 1)

    def _fill(self, layer: int) -> None:
        """Insert rows in growing batches, each linked to what was there before."""
        links = self.layers[layer]
        near = np.full(links.shape, -np.inf, dtype=np.float32)
        at = 1
        while at < len(links):
            new = np.arange(at, min(len(links), 2 * at, at + QUERIES))
            if at <= 4 * NEIGHBOURS:
                ids = np.broadcast_to(np.arange(at), (len(new), at))
                cosines = self.unit[new] @ self.unit[:at].T
            else:
                ids, cosines, _ = self._beam(self.unit[new], self._entries(self.unit[new], layer, at), links, at, BEAM)
            order = np.argsort(-cosines, axis=1)
            ids, cosines = np.take_along_axis(ids, order, 1), np.take_along_axis(cosines, order, 1)
            self._connect(links, near, new, ids, cosines)
            at = int(new[-1]) + 1

    def _connect(self, links, near, new, ids, cosines) -> None:
        """Link new rows to candidates that are nearer to them than to any chosen before, and back."""
        among = np.einsum("qad,qbd->qab", self.unit[ids], self.unit[ids])
        chosen = np.zeros(ids.shape, dtype=bool)
        for c in range(ids.shape[1]):
            closest = np.where(chosen, among[:, c], -np.inf).max(1)
            chosen[:, c] = (ids[:, c] >= 0) & (cosines[:, c] > closest) & (chosen.sum(1) < NEIGHBOURS)
        # Free places go to the nearest of the others.
        rank = np.argsort(np.where(chosen, 0, np.where(ids >= 0, 1, 2)), axis=1, kind="stable")[:, :NEIGHBOURS]
        picked, value = np.take_along_axis(ids, rank, 1), np.take_along_axis(cosines, rank, 1)
        links[new, :picked.shape[1]] = picked
        near[new, :picked.shape[1]] = np.where(picked >= 0, value, -np.inf)
        for i, to, cosine in zip(np.repeat(new, picked.shape[1]).tolist(), picked.ravel().tolist(), value.ravel().tolist()):
            if to >= 0:
                place = int(near[to].argmin())
                if cosine > near[to, place]:
                    links[to, place], near[to, place] = i, cosine

    def _entries(self, queries: np.ndarray, layer: int, among: int) -> np.ndarray:
        """Places to start from in a layer: the nearest that the layers above hold."""
        start = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self.layers[:layer]:
            if len(links) > among:
                break
            if len(links) <= 4 * NEIGHBOURS:
                start = np.argsort(-(queries @ self.unit[:len(links)].T), axis=1)[:, :STEP]
            else:
                ids, cosines, _ = self._beam(queries, start, links, len(links), 2 * STEP)
                start = np.take_along_axis(ids, np.argsort(-cosines, axis=1)[:, :STEP], 1)
        return start

    def _beam(self, queries, start, links, size, width):
        """The ``width`` nearest rows found for each query, their cosines, and all rows seen."""
        every = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), size + 1), dtype=bool)
        seen[:, size] = True  # stands for no neighbour
        ids = np.full((len(queries), width), size, dtype=np.int64)
        cosines = np.full((len(queries), width), -np.inf, dtype=np.float32)
        spent = np.ones((len(queries), width), dtype=bool)
        fresh = np.where(start >= 0, start, size)
        while True:
            # Of a row that several neighbours point to, one stays.
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = size
            fresh = np.where(seen[every, fresh], size, fresh)
            seen[every, fresh] = True
            found = np.einsum("qd,qnd->qn", queries, self.unit[np.minimum(fresh, size - 1)])
            found[fresh == size] = -np.inf
            ids, cosines = np.hstack((ids, fresh)), np.hstack((cosines, found))
            spent = np.hstack((spent, fresh == size))
            best = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
            ids, cosines, spent = (np.take_along_axis(x, best, 1) for x in (ids, cosines, spent))
            if spent.all():
                return np.where(np.isfinite(cosines), ids, -1), cosines, seen[:, :size]
            turn = np.argpartition(np.where(spent, np.inf, -cosines), min(STEP, width) - 1, axis=1)[:, :STEP]
            open_ = ~np.take_along_axis(spent, turn, 1)
            np.put_along_axis(spent, turn, True, 1)
            fresh = links[np.take_along_axis(ids, turn, 1) * open_]
            fresh = np.where((fresh >= 0) & (fresh < size) & open_[:, :, None], fresh, size).reshape(len(queries), -1).astype(np.int64)

    def near(self, queries: np.ndarray, least: float, width: int) -> np.ndarray:
        """For each query, a flag for every row found with a cosine of about ``least`` or more."""
        size = len(self.unit)
        out = np.zeros((len(queries), size), dtype=bool)
        if width >= size:
            for at in range(0, len(queries), QUERIES):
                out[at:at + QUERIES] = queries[at:at + QUERIES] @ self.unit.T >= least
            return out
        links = self.layers[-1]
        for at in range(0, len(queries), QUERIES):
            own, hits = queries[at:at + QUERIES], out[at:at + QUERIES]
            ids, cosines, seen = self._beam(own, self._entries(own, len(self.layers) - 1, size), links, size, width)
            query, place = np.nonzero(cosines >= least)
            row = ids[query, place]
            while len(query):
                hits[query, row] = True
                around = np.zeros_like(seen)
                for k in range(links.shape[1]):
                    to = links[row, k]
                    around[query[to >= 0], to[to >= 0]] = True
                query, row = np.nonzero(around & ~hits)
                good = _cosines(own, self.unit, query, row) >= least
                query, row = query[good], row[good]
        return out


def _cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Dot products of the rows a[i] and b[j], in parts of bounded memory."""
    out = np.empty(len(i), dtype=a.dtype)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        out[part] = np.einsum("nd,nd->n", a[i[part]], b[j[part]])
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow in squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _audit(unit: np.ndarray, queries: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Random queries, and a flag for each of them and every row: whether a full comparison links them.

    An eighth of the queries, and more until LINKED_AUDITS of them have links.
    With ``same``, queries are the rows themselves, and no row is linked with itself.
    """
    order = np.random.default_rng(1).permutation(len(queries))
    parts, linked = [], 0
    for at in range(0, len(order), QUERIES):
        if at >= len(order) // 8 and linked >= LINKED_AUDITS:
            break
        own = order[at:at + QUERIES]
        true = queries[own] @ unit.T >= least
        if same:
            true[np.arange(len(own)), own] = False
        linked += np.count_nonzero(true.any(1))
        parts.append(true)
    true = np.concatenate(parts)
    return order[:len(true)], true


def shard_links(graph: SmallWorldGraph, vectors: np.ndarray, queries: np.ndarray, least: float = LEAST_COSINE,
                least_recall: float = LEAST_RECALL) -> np.ndarray:
    """A flag for every query and row of the shard: whether they are linked. Vectors have length 1 in double precision.

    The beam is wide enough when audited queries with links find ``least_recall`` of
    their own on average, so large groups do not outvote small ones.
    """
    small = queries.astype(np.float32)
    width, slack = BEAM, least - 1e-5
    audited, true = _audit(graph.unit, small, slack, queries is vectors)
    links = np.count_nonzero(true, axis=1)
    while True:
        found = graph.near(small, slack, width)
        shares = np.count_nonzero(found[audited] & true, axis=1)[links > 0] / links[links > 0]
        if width >= len(graph.unit) or not len(shares) or shares.mean() >= least_recall:
            break
        width *= 4
    found[audited] |= true
    query, row = np.nonzero(found)
    found[query, row] = _cosines(queries, vectors, query, row) >= least
    return found


def link_vectors(rows: DataFrame, least: float = LEAST_COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """vec_id, n_links and component_id for every row.

    rows: vec_id, embedding, label; other columns are ignored. Vectors are
    linked when their labels are equal and their cosine is ``least`` or more.
    n_links counts the other vectors linked directly, repeated rows included;
    component_id is the smallest vec_id that links reach, the own one
    included. Rows without label, and vectors that are null, empty, zero or
    hold null or non-finite numbers, are linked with nothing, and so are
    vectors of different lengths.
    """
    rows = reliable(rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")))
    fine = "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity') and not isnan(x)) " \
           "and exists(embedding, x -> x != 0)"
    usable = rows.where(fine).withColumn("width", F.size("embedding"))
    nodes = reliable(usable.groupBy("label", "width", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("id", F.coalesce("id", F.xxhash64("label", "embedding"))))
    shards = nodes.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / F.lit(shard_vectors)).alias("shards"))
    dealt = nodes.join(shards, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards")).drop("shards")

    def build(table: pa.Table) -> pa.Table:
        # Random order, the same in every run: it decides the layers of the graph.
        table = table.sort_by("id").take(np.random.default_rng(0).permutation(table.num_rows))
        width = table["width"][0].as_py()
        vectors = _unit(table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, width))
        graph = SmallWorldGraph(vectors.astype(np.float32))
        return pa.table({
            "label": table["label"][:1].cast(pa.string()), "width": table["width"][:1], "shard": table["shard"][:1],
            "ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()), "copies": pa.array([table["copies"].to_numpy().tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()), "graph": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary()))})

    def search(table: pa.Table) -> pa.Table:
        row = {name: table[name][0].as_py() for name in table.column_names}

        def side(end: str):
            vectors = np.frombuffer(row["vectors" + end]).reshape(-1, row["width"])
            layers = [np.frombuffer(x, dtype=np.int32).reshape(-1, 2 * NEIGHBOURS) for x in row["graph" + end]]
            ids, copies = (np.frombuffer(row[name + end], dtype=np.int64) for name in ("ids", "copies"))
            return ids, copies, vectors, SmallWorldGraph(vectors.astype(np.float32), layers)

        ids, copies, vectors, graph = side("")
        if row["shard"] == row["shard_b"]:
            found = shard_links(graph, vectors, vectors, least)
            found |= found.T
            np.fill_diagonal(found, False)
            counts = found @ copies.astype(np.float64) + copies - 1
        else:
            more, many, others, graph_b = side("_b")
            found = shard_links(graph, vectors, others, least).T | shard_links(graph_b, others, vectors, least)
            counts = np.concatenate((found @ many.astype(np.float64), copies.astype(np.float64) @ found))
            ids = np.concatenate((ids, more))
            square = np.zeros((len(ids), len(ids)), dtype=bool)
            square[:len(vectors), len(vectors):], square[len(vectors):, :len(vectors)] = found, found.T
            found = square
        # The smallest id that can be reached inside this pair of shards.
        order = np.argsort(ids)
        key, reached = ids.copy(), np.zeros(len(ids), dtype=bool)
        for i in order:
            if not reached[i]:
                edge = np.array([i])
                while len(edge):
                    reached[edge], key[edge] = True, ids[i]
                    edge = np.flatnonzero(found[edge].any(0) & ~reached)
        return pa.table({"id": ids, "n": counts.astype(np.int64), "key": key})

    shape = "label string, width int, shard long, ids binary, copies binary, vectors binary, graph array<binary>"
    index = reliable(dealt.groupBy("label", "width", "shard").applyInArrow(build, shape))
    other = index.select("label", "width", *(F.col(c).alias(f"{c}_b") for c in ("shard", "ids", "copies", "vectors", "graph")))
    pairs = index.join(other, ["label", "width"]).where("shard <= shard_b")
    found = reliable(pairs.groupBy("label", "width", "shard", "shard_b").applyInArrow(search, "id long, n long, key long"))

    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    labels = components(found.select("id", "key").where("id != key").union(found.select("key", "key").where("id != key")).distinct())
    named = nodes.select("label", "embedding", "id").join(counts, "id").join(labels.withColumnRenamed("label", "least"), "id", "left") \
        .select("label", "embedding", "n_links", F.coalesce("least", "id").alias("component_id"))
    linked = usable.select("vec_id", "label", "embedding").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.expr(fine), F.lit(False))) \
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)
