"""Mixing of sources to target weights, in blocks of a fixed number of words.

The documents of a source form one stream of words in pseudorandom order,
which is cut into blocks. Every source gets as many slots in the mix as its
target asks for. One pseudorandom permutation spreads all slots over the
output shards, so the sources of a shard are a multinomial draw under fixed
totals. A second permutation, one per source and pass, names the block that a
slot takes; passes repeat a source only after all of its blocks were taken.

Everything is made of DataFrame expressions. Streams are numbered in buckets,
so no source, however large, is sorted by one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
BUCKET_DOCUMENTS = 20_000
WORD = r"[^\x20\x09-\x0D]++"
_WALKS = 12


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, another one for each key.

    Indexes are seen as places in a table of about sqrt(size) columns, whose
    rows and columns are shifted in turn (a Feistel network). Places beyond
    the size are mapped again; fewer than the number of columns exist.
    """
    across = F.ceil(F.sqrt(size.cast("double")))
    down = F.ceil(size / across)

    def shuffled(x: Column) -> Column:
        a, b = F.floor(x / down), F.pmod(x, down)
        for turn in (0, 2, 4):
            a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(turn), *key), across), across)
            b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(turn + 1), *key), down), down)
        return a * down + b

    # The first step always moves; later ones only move places beyond the size.
    return F.aggregate(F.sequence(F.lit(1), F.lit(_WALKS)), F.lit(-1).cast("long"),
                       lambda x, _: F.when(x < 0, shuffled(index.cast("long"))).when(x >= size, shuffled(x)).otherwise(x))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """source, source_no, source_size, target: the words that each source gives to the mix.

    sizes: one row per source with its words. Sources by code point, null
    last, get the weights in turn and share ``share`` times all words. No
    target exceeds ``most`` times its source; what is over goes to the others
    by weight. The table has one row per source, so its windows stay small.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.select("source", F.col("size").alias("source_size"), rank.alias("source_no"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))).cast("int") + 1)
    rows = rows.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap / weight. The common level (words per weight)
    # rises as long as sources below it are capped, so its largest value is the final one.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    rows = rows.withColumn("level", (everything - capped) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return rows.withColumn("target", F.least("cap", level * F.col("weight"))) \
        .select("source", "source_no", "source_size", "target")


@dataclass
class Mix:
    """``documents``: every input row with size, source_size, target and its place in the stream of its source.

    ``pieces``: shard, slot and pass of the mix, with the part of a document
    there: source_no and first (which name the document), start and length in words.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS) -> Mix:
    """Choose the blocks of words that the mix takes from every source.

    docs: doc_id, text, source. A null text has no words and is never taken;
    a null source is a source of its own. Repeated rows count as often as they
    occur. Other columns are ignored. Equal input gives an equal mix.
    """
    buckets = max(1, -(-docs.count() // BUCKET_DOCUMENTS))
    rows = reliable(docs.select(
        F.col("doc_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(11), "doc_id", "text").alias("place")))
    targets = reliable(source_targets(rows.groupBy("source").agg(F.sum("size").alias("size")), weights, share, most)
                       .withColumn("blocks", F.ceil(F.col("source_size") / F.lit(block_words)))
                       .withColumn("slots", F.when(F.col("blocks") > 0, F.round(
                           F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")).otherwise(F.lit(0))))

    # Words before each document: those of earlier buckets and of earlier documents in its own.
    rows = rows.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")) \
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    documents = rows.withColumn("upto", F.sum("size").over(within)) \
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))) \
        .withColumn("first", F.col("bucket_start") + F.col("upto") - F.col("size")) \
        .select("doc_id", "source", "size", "place", "first")
    named = targets.select(F.col("source").alias("s"), "source_no", "source_size", "target")
    documents = reliable(documents.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s"))

    # One row per slot, made in two steps so that no array grows with the source.
    ahead = F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)) - F.col("slots")
    every = F.sum("slots").over(Window.partitionBy())
    lots = targets.select("source_no", "blocks", "slots", ahead.alias("ahead"), every.alias("every")).where("slots > 0") \
        .withColumn("lot", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SHARD_BLOCKS})"))).repartition(buckets, "source_no", "lot")
    slots = lots.withColumn("i", F.explode(F.expr(
        f"sequence(lot * {SHARD_BLOCKS}, least(slots, (lot + 1) * {SHARD_BLOCKS}) - 1)")))
    place = permuted(F.col("ahead") + F.col("i"), F.col("every"), F.lit("slots"))
    turn = F.floor(F.col("i") / F.col("blocks"))
    slots = slots.select("source_no", turn.alias("pass"), place.alias("place"),
                         permuted(F.pmod("i", "blocks"), F.col("blocks"), F.col("source_no"), turn).alias("block")) \
        .select("source_no", "pass", "block", F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"),
                F.pmod("place", F.lit(SHARD_BLOCKS)).alias("slot"))

    size = F.lit(block_words).cast("long")
    parts = documents.where("size > 0").select(
        "source_no", "first", "size",
        F.explode(F.expr(f"sequence(first div {block_words}, (first + size - 1) div {block_words})")).alias("block"))
    start = F.greatest(F.col("block") * size - F.col("first"), F.lit(0))
    end = F.least((F.col("block") + 1) * size - F.col("first"), F.col("size"))
    parts = parts.select("source_no", "block", "first", start.alias("start"), (end - start).alias("length"))
    # Both sides grow with the input, whatever their estimated sizes are.
    return Mix(documents, slots.hint("merge").join(parts, ["source_no", "block"]))


def taken_words(mix: Mix) -> DataFrame:
    """Every document with ``taken``: the words that the mix takes from it, repeats counted."""
    taken = mix.pieces.groupBy("source_no", "first").agg(F.sum("length").alias("taken"))
    # Documents without words share their place with the next one and take nothing.
    return mix.documents.join(taken, ["source_no", "first"], "left") \
        .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: one row per run of neighbouring blocks taken from a document.

    A document taken as a whole keeps its text unchanged. ``n_chars`` is renewed if it is there.
    """
    mix = mix_sources(docs, **options)
    run = F.col("start") - F.sum("length").over(
        Window.partitionBy("source_no", "first", "pass").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)) + F.col("length")
    runs = mix.pieces.select("source_no", "first", "pass", "start", "length", run.alias("run")) \
        .groupBy("source_no", "first", "pass", "run").agg(F.min("start").alias("start"), F.sum("length").alias("length")) \
        .join(mix.documents.where("size > 0"), ["source_no", "first"])
    # Equal rows are told apart by their number, so each finds its own runs.
    copy = lambda order: F.row_number().over(Window.partitionBy("_id", "_place").orderBy(order))
    named = mix.documents.where("size > 0").select(F.col("doc_id").alias("_id"), F.col("place").alias("_place"), "source_no", "first")
    named = named.withColumn("_copy", copy("first"))
    runs = runs.select("source_no", "first", "start", "length", "size").join(named, ["source_no", "first"]) \
        .select("_id", "_place", "_copy", F.col("start").alias("_start"), F.col("length").alias("_length"), F.col("size").alias("_size"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64(F.lit(11), "doc_id", "text").alias("_place")) \
        .withColumn("_copy", copy("_place"))
    rows = rows.join(runs, rows._id.eqNullSafe(runs._id) & (rows._place == runs._place) & (rows._copy == runs._copy))
    words = F.regexp_extract_all(F.col("_row.text"), F.lit(r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))
    text = F.when(F.col("_length") == F.col("_size"), F.col("_row.text")).otherwise(
        F.array_join(F.slice(words, (F.col("_start") + 1).cast("int"), F.col("_length").cast("int")), ""))
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(fresh.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))
