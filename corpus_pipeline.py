"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and works on all that
the stage before it kept. Results are written as Parquet below the session's
checkpoint folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import jaccard_join, jobs, mixing, packing, quality, secrets
from hirescope.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the counted rules and the classifier trained on labelled documents."""
    model = quality.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality.judge_quality(docs, model).where("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles overlap by 80 % or more."""
    return jaccard_join.drop_similar(docs, words=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and other secrets replaced by a mark."""
    return secrets.redact_secrets(docs, secrets.train_secret_model(secrets.labelled_samples(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of the sources at their target weights; parts of documents may be left out or repeated."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return packing.pack_documents(docs, jobs.default_tokenizer(), jobs.SEQUENCE_LENGTH, jobs.END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("secrets", hide_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"pipeline-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
