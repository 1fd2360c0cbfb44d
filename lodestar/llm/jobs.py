"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job is a function ``(spark, data_dir) -> DataFrame`` and returns ids, counts and digests of
what its operator made, so that runs can be compared without moving texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    decontamination, hyperminhash, main_text, mixing, near_duplicates, periodic_runs as runs, quality, repeated_passages, sharding, spelling_variants as spelling,
    token_files, toxicity, vector_search,
)
from lodestar.session import checkpoint, job_dir
from lodestar.sources.tables import table_path

SHARDS = 16


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each to keep."""
    return hyperminhash.overlap_groups(read(spark, data_dir, "documents"), shingle_words=2, percent=80)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and which items they come from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read(spark, data_dir, "benchmark"), window=10)
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    sizes, _ = mixing.mix_sources(read(spark, data_dir, "documents"))
    return sizes.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, with shards of near-equal bytes.

    The id alone decides, so equal texts aren't kept together.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return sharded(docs, f"{job_dir(spark, 'shard_map', data_dir)}").drop("text")


def sharded(docs: DataFrame, map_path: str) -> DataFrame:
    """``docs`` with sizes, checksums and places; the slot map is stored as the next version of ``map_path``."""
    slotted = sharding.add_slots(docs)
    slot_map = sharding.save_map(sharding.assign_slots(sharding.slot_sizes(slotted), SHARDS), map_path)
    checked = slotted.withColumn("text_crc32", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    lawful = checked.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
    return sharding.place_records(lawful, slot_map)


def held_out() -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(docs, read(spark, data_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.add_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    stats = checkpoint(quality.add_statistics(docs))
    model = quality.train(stats, read(spark, data_dir, "labels").where(~held_out()))
    return quality.add_quality(stats, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier document has."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    kept = repeated_passages.remove_repeated_passages(docs, window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list what reading them back gives.

    The vocabulary file lies in ``tokenizer_dir`` (default: the folder in ``TOKENIZER_DIR``).
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{job_dir(spark, 'token_files', data_dir)}/{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, data_dir, "documents"), file, path)
    return token_files.token_documents(spark, path)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    found = main_text.add_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of ``docs``, and the more frequent word it is probably a misspelling of."""
    return spelling.spelling_variants(docs, least_letters=6, least_count=5, ratio=5)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Looping passages of every document: their number, the one repeated most, and digests of all and of the text without them."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return runs.add_periodic_runs(docs, least_words=6, least_periods=4).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
