"""Jobs over whole tables: each takes (spark, folder of tables) and returns one DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import as_table, checkpoint_root
from ..sources.tables import table_path
from . import (bpe_tree, centroids, jaccard_join, language, masked_lm, mixing, packing, periodic_runs, quality, secrets,
               url_rules, vector_links, warc)

#: Written URL rules: verdict, host (with its subdomains), start of the path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
SEQUENCE_LENGTH = 1024
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """The JSON text of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def masked_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a masked language model trained on all documents explains each of them."""
    docs = read_table(spark, data_dir, "documents")
    return masked_lm.score_documents(docs, masked_lm.train_window_network(docs), masked_lm.count_words(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 token ids, each with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, default_tokenizer(), SEQUENCE_LENGTH, END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents")).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to WARC archives and read back."""
    folder = warc.archive_folder(spark, checkpoint_root(spark))
    written = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(written, folder, with_payload=False) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the written URL rules and by what can be learned from them.

    Pages that a rule covers are the labelled ones; combinations mined from them decide for the rest.
    """
    pages = read_table(spark, data_dir, "pages")
    ruled = url_rules.judge_urls(pages.select("url"), URL_RULES, [])
    labelled = ruled.where("rule is not null").select("row.url", (F.col("verdict") == url_rules.BLOCK).alias("blocked"))
    judged = url_rules.judge_urls(pages, URL_RULES, url_rules.mine_blocked_tokens(labelled, naming=url_rules.HOST_TOKENS))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors of the same label have a cosine of 0.98 or more with each vector, and its group."""
    found = vector_links.link_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of secrets in every document, with a count for each fixed pattern."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs.select("doc_id", "text"), secrets.train_secret_model(secrets.labelled_samples(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = F.filter("spans", lambda s: s.kind != secrets.RANDOM)
    return found.select("row.doc_id", *(count(k).alias(f"n_{k}") for k, _, _ in secrets.PATTERNS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether rules and the trained classifier keep it."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    judged = quality.judge_quality(docs.select("doc_id", "text"), model)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    taken = mixing.taken_words(mixing.mix_sources(read_table(spark, data_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with the squared distances and the final centroids' checksums."""
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    assigned, centres = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=16, rounds=3, first=first)
    assigned = as_table(assigned, "clusters")
    # One row per cluster.
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    sums = [sums.get(c, 0) for c in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return assigned.select("vec_id", "cluster", "distance", of_cluster(sums, "long").alias("cluster_inertia"),
                           F.lit(sum(sums)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    tokenizer = default_tokenizer()
    encoded = bpe_tree.encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe_tree.decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def periodic_documents(docs: DataFrame) -> DataFrame:
    """For every text the number of periodic runs, the one that lasts most periods, and checksums of all runs and of the
    text without their repeats."""
    found = periodic_runs.collapse_runs(docs).withColumn("most", F.get("runs", F.col("longest")))
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
