"""Exact similarity join of documents on their word shingles, by partitioning the shingle universe.

Two sets of similar sizes with a Jaccard similarity of p percent or more differ
in at most H shingles. If a hash deals all shingles into more than H segments,
the two sets agree on at least one segment. So documents that share no segment
are never compared, and none that are similar are missed.

1. Sizes form bands. A document is cut into the segments of its own band and of
   the band below, and each segment becomes a key.
2. Segments of less than two shingles say little and would join half the
   corpus, so they are no keys. Each band has some segments more than needed to
   make up for them; how many is chosen by the expected number of keys. A
   document with more such segments than that adds, for every segment, the keys
   that remain when one shingle is left out.
3. Documents that share keys are compared by parity sketches, bit strings that
   differ in no more places than the sets do. This drops nearly all pairs that
   only share passages.
4. What remains linked is compared exactly, on the whole texts.

Only links that join groups are passed on, never all pairs. Equal sets count as
one throughout.
"""

from __future__ import annotations

import bisect
import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable
from .components import components
from .hashing import mix, shingle_set

WORDS = 4
PERCENT = 85
#: Documents of a sketch group, and shingles of a text group, that one task holds at a time.
BLOCK_DOCUMENTS = 4000
BLOCK_SHINGLES = 2_000_000
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, with A-Z in lower case."""
    return shingle_set((text or b"").translate(_LOWER), words)


def fingerprint(items: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = np.array([np.bitwise_xor.reduce(mix(items)) + np.uint64(len(items))], dtype=np.uint64)
    return int(mix(total).view(np.int64)[0])


def allowed_difference(sizes, percent: int):
    """The most items in which two sets may differ; sizes: the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


# --- keys --------------------------------------------------------------------------------

@functools.lru_cache(maxsize=None)
def band_starts(percent: int, largest: int = 1 << 40) -> tuple[int, ...]:
    """Smallest size of each band; sets similar to one of a band lie in it or in the next."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(100 * starts[-1] // percent + 1)
    return tuple(starts)


@functools.lru_cache(maxsize=None)
def segments(band: int, percent: int) -> tuple[int, int]:
    """How many segments the band's sets are cut into, and how many of them may be light."""
    smaller = band_starts(percent)[band + 1] - 1
    least = allowed_difference(smaller + 100 * smaller // percent, percent) + 1
    if least == 1:
        return 1, 0

    def expected_keys(spare: int) -> float:
        count = least + spare
        load = smaller / count
        light = count * math.exp(-load) * (1 + load)
        term = total = math.exp(-light)
        for i in range(1, spare + 1):
            term *= light / i
            total += term
        return count + (1 - total) * (smaller + count)

    spare = min(range(max(3, least // 3)), key=expected_keys)
    return least + spare, spare


def set_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set; two sets that are similar but not equal share at least one."""
    own = bisect.bisect_right(band_starts(percent), len(items)) - 1
    out = []
    for band in range(max(0, own - 1), own + 1):
        count, spare = segments(band, percent)
        if count == 1:  # only equal sets are similar
            continue
        spread = mix(items + np.uint64(band))
        place = (spread >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        order = np.argsort(place, kind="stable")
        place, spread = place[order], mix(spread[order])
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        sizes = np.diff(np.append(first, len(place)))
        total, named = np.add.reduceat(spread, first), mix(place[first] + np.uint64(band << 32))
        # Sets that are similar to a smaller one than the band's largest differ less, so fewer segments do.
        needed = count if band < own else allowed_difference(len(items) + 100 * len(items) // percent, percent) + 1 + spare
        solid = (sizes > 1) & (place[first] < needed)
        if needed - np.count_nonzero(solid) <= spare:
            out.append(mix(total[solid] ^ named[solid]))
            continue
        out.append(mix(total ^ named))
        rest = np.repeat(sizes, sizes) > 1
        out.append(mix((np.repeat(total, sizes) - spread)[rest] ^ np.repeat(named, sizes)[rest]))
        if 4 * (count - len(first)) >= count + 1:  # a short text, most of whose segments are empty
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), place)
            out.append(mix(mix(empty + np.uint64(band << 32))))
    # 48 bits: a rare clash of keys only adds a comparison, and shorter keys are cheaper to shuffle.
    return np.unique(np.concatenate(out)) >> np.uint64(16) if out else np.empty(0, dtype=np.uint64)


# --- comparisons -------------------------------------------------------------------------

def sketch(items: np.ndarray) -> np.ndarray:
    """Parity of the number of items at each of 2^k places, with 2^k at least the size (and 64)."""
    width = max(64, 1 << max(0, len(items) - 1).bit_length())
    odd = np.bincount((items & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def linked(sizes: np.ndarray, sketches: list[np.ndarray], percent: int, same: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """A group number for each set: sets are joined if their sketches allow similarity and ``same`` agrees."""
    width = min(map(len, sketches))
    # A longer sketch folds to a shorter one, as places are the low bits of a hash.
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), 0) for s in sketches])
    group = np.arange(len(sizes))
    for i in range(len(sizes) - 1):
        other = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        if len(other):
            apart = np.bitwise_count(bits[other] ^ bits[i]).sum(1, dtype=np.int64)
            for j in other[apart <= allowed_difference(sizes[other] + sizes[i], percent)]:
                if group[i] != group[j] and (same is None or same(i, j)):
                    group[group == group[j]] = group[i]
    return group


def _grouped(rows: DataFrame, keys: list[str], join: Callable[[list], np.ndarray]) -> DataFrame:
    """Links found by ``join`` in every group of rows with equal ``keys``, as columns key and id.

    Rows of a group follow each other after the sort, so a task holds one group at a time.
    The last column but one of ``rows`` is the id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key: tuple, held: list) -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                ids = np.array([h[0] for h in held], dtype=np.int64)
                group = join(held)
                names, of, count = np.unique(group, return_inverse=True, return_counts=True)
                many = count[of] > 1
                if many.any():
                    # A link is named by the smallest id in its group and the keys, so repeated tasks agree.
                    least = np.full(len(names), np.iinfo(np.int64).max)
                    np.minimum.at(least, of, ids)
                    yield pa.RecordBatch.from_arrays([pa.array(least[of][many]), pa.array(ids[many])], names=["key", "id"])

        key, held = None, []
        for batch in batches:
            for *now, id_, data, size in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
                if now != key:
                    yield from links(key, held)
                    key, held = now, []
                held.append((id_, data, size))
        yield from links(key, held)

    return rows.repartition(*keys).sortWithinPartitions(*keys, "id").select(*keys, "id", "data", "size").mapInArrow(run, "key long, id long")


def _in_blocks(rows: DataFrame, group: str, measure: str, most: int) -> DataFrame:
    """Deal large groups into blocks and give every two blocks a group of their own, as ``first`` and ``second``.

    ``measure`` adds up to about ``most`` in a block.
    """
    within = Window.partitionBy(group).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    block = F.floor(F.coalesce(F.sum(measure).over(within), F.lit(0)) / F.lit(most))
    rows = rows.withColumn("block", block).withColumn("last", F.max("block").over(Window.partitionBy(group)))
    other = F.explode(F.when(F.col("last") == 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("last")), F.col("block"))))
    return rows.withColumn("other", other).select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")) \
        .drop("block", "last", "other")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id for every row of ``docs``.

    docs: doc_id, text; other columns are ignored. Two documents are linked
    when their shingle sets overlap by ``percent`` of their union or more.
    component_id is the smallest doc_id that links reach, the own one included.
    A text with fewer words than a shingle is one shingle as a whole. A text
    that is null or has no word has no shingles and is linked with nothing.
    Repeated rows are linked with each other and all returned. text_hash is
    ``xxhash64(text)``.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(t.as_py(), words) for t in batch.column("text"))
            rows = [(len(s), fingerprint(s), sketch(s).tobytes()) if len(s) else (0, None, None) for s in sets]
            size, id_, data = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(size, pa.int64()), pa.array(id_, pa.int64()), pa.array(data, pa.binary())],
                names=["doc_id", "text_hash", "size", "id", "data"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids, held = [], [], 0
            for i, text in enumerate(batch.column("text")):
                items = shingles(text.as_py(), words)
                if len(items):
                    found.append(set_keys(items, percent))
                    ids.append(np.full(len(found[-1]), fingerprint(items)))
                    held += len(found[-1])
                if found and (held > 200_000 or i == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))], names=["key", "id"])
                    found, ids, held = [], [], 0

    described = reliable(texts.mapInArrow(describe, "doc_id long, text_hash long, size long, id long, data binary"))
    sets = described.where("id is not null").groupBy("id").agg(F.first("size").alias("size"), F.first("data").alias("data"), F.min("doc_id").alias("doc_id"))

    # Keys of only one set lead nowhere. Near copies share many keys; equal lists of ids are one group.
    same = Window.partitionBy("key")
    shared = texts.select("text").mapInArrow(keys, "key long, id long") \
        .select("id", F.min("id").over(same).alias("least"), F.max("id").over(same).alias("most"), F.sum(F.xxhash64("id") % (1 << 40)).over(same).alias("sum")) \
        .where("least < most").select(F.xxhash64("least", "most", "sum").alias("group"), "id").distinct()
    sketched = _in_blocks(shared.withColumn("one", F.lit(1)), "group", "one", BLOCK_DOCUMENTS).join(sets.select("id", "size", "data"), "id")
    likely = _grouped(sketched, ["group", "first", "second"],
                      lambda held: linked(np.array([h[2] for h in held]), [np.frombuffer(h[1], dtype=np.uint64) for h in held], percent))
    clusters = components(likely.distinct())

    def exact(held: list) -> np.ndarray:
        items = [shingles(h[1], words) for h in held]
        sizes = np.array([len(s) for s in items])

        def same_set(i: int, j: int) -> bool:
            both = len(np.intersect1d(items[i], items[j], assume_unique=True))
            return 100 * both >= percent * (sizes[i] + sizes[j] - both)

        return linked(sizes, [sketch(s) for s in items], percent, same_set)

    # One text stands for each set; the hash finds it among rows that share a doc_id.
    chosen = described.where("id is not null").groupBy("id").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("size").alias("size"))
    blocks = _in_blocks(clusters.join(chosen, "id").select("id", "label", "size", "row.*"), "label", "size", BLOCK_SHINGLES)
    compared = blocks.withColumnRenamed("doc_id", "_doc").withColumnRenamed("text_hash", "_hash")
    compared = texts.join(compared, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))) \
        .select("label", "first", "second", "id", F.col("text").alias("data"), "size")
    labels = components(_grouped(compared, ["label", "first", "second"], exact).distinct())

    named = described.drop("data").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    least = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "label", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are linked to a document with a smaller doc_id.

    Of repeated rows with the same doc_id and text, one stays.
    """
    kept = similar_groups(docs, words, percent).where("doc_id <=> component_id").select(F.xxhash64("doc_id", "text_hash").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("_key"))
    # One key for both steps, so the texts are shuffled once.
    return rows.join(kept, "_key").dropDuplicates(["_key"]).select("row.*")
