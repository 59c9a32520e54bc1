"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
kept and ``root`` the folder of the corpus's tables, and returns a DataFrame.
:func:`run` writes each stage's result as Parquet under the session's shared
checkpoint folder and reads it back for the next, so a lost executor costs at
most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshift.llm import byte_pairs, decontaminate, near_copies, personal_data, quality
from keyshift.session import work_path
from keyshift.sources.store import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that the quality classifier rejects."""
    return quality.drop_rejected(docs, read_table(spark, root, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With personal data replaced by its kind."""
    return personal_data.redact(docs)


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With the texts' token ids, for training."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal data", redact_personal_data),
    ("encoding", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The corpus's documents after all stages."""
    docs = read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = work_path(spark, f"corpus-{number}-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
