"""Prepare a training corpus from a folder of tables.

Toxic documents are rejected, one document of each group of near-duplicates stays, documents that
repeat benchmark items go, sources are mixed to their target weights, and the rest is assigned to
shards of near-equal bytes. Every stage takes ``(spark, docs, data_dir)`` and works on all that the
stage before it kept; its result is written as Parquet and read again for the next one. All
stages but the last return the columns of ``docs`` unchanged.

All stages accept empty tables, NULL and empty texts, repeated rows and extra columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import decontamination, jobs, mixing, near_duplicates, toxicity
from lodestar.llm.texts import quoted
from lodestar.session import job_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that aren't predicted to be toxic; texts without words stay."""
    scored = toxicity.add_toxicity(docs, jobs.toxicity_model(spark, docs, data_dir))
    return scored.where("predicted = 0").select(*map(quoted, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that share no run of ten words (or whole short item) with the benchmark."""
    found = decontamination.find_benchmark_text(docs, jobs.read(spark, data_dir, "benchmark"), window=10)
    return found.where("size(hits) = 0").select(*map(quoted, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as its source's target asks for: not at all, or up to three times."""
    _, plan = mixing.mix_sources(docs)
    return mixing.take_copies(docs, plan)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Append each row's shard and its place there; the slot map is kept beside the job's output."""
    return jobs.sharded(docs, f"{job_dir(spark, 'corpus_shard_map', data_dir)}/{uuid.uuid4().hex}")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each run writes its own folder."""
    docs = jobs.read(spark, data_dir, "documents")
    folder = f"{job_dir(spark, 'corpus', data_dir)}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
