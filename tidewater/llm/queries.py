"""Each operator over the tables of a folder, with production settings.

Every function takes (spark, tables_dir), where tables_dir holds the tables
``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, exact_dedup, language, licenses, near_dedup, packing, repeats, sharding, toxicity, warc
from tidewater.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that saw four of five parts of them."""
    docs = table(spark, tables_dir, "documents")
    model = language.train(docs.filter(fold(5) != 0))
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the licences they state."""
    return licenses.license_notices(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the test items that they hold copies of."""
    return decontaminate.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from WARC archives of all pages."""
    pages = table(spark, tables_dir, "pages")
    folder = f"{work_dir(spark, 'warc')}/archives"
    warc.write_warc(pages, folder)
    kind = pages.schema["page_id"].dataType
    return (warc.read_warc(spark, folder).filter("last")
            .select(F.col("id").cast(kind).alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                    "record_type", F.col("refers_to").cast(kind).alias("refers_to")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that saw the labels of two of three parts of them."""
    docs = table(spark, tables_dir, "documents")
    labelled = docs.filter(fold(3) != 1).select("doc_id", "text").join(table(spark, tables_dir, "labels").select("doc_id", "toxic"), "doc_id")
    score = toxicity.toxicity_of(F.col("text"), toxicity.train(labelled))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates that it belongs to."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return (sharding.byte_shards(table(spark, tables_dir, "documents"), 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left of it once passages that occur before are removed."""
    return (repeats.repeated_passages(table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))
