"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, exact_dedup, language, near_dedup, packing
from tidewater.llm.queries import table, tokenizer_path
from tidewater.llm.tables import saved
from tidewater.session import work_dir

#: Texts of which fewer words fit any known language than this share are rejected.
MIN_LANGUAGE_SCORE = 0.2


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the model, learned from the documents' own languages, recognises.

    If no document names its language, all whose text has a letter stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), model)
    return docs.filter((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE))


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    return decontaminate.without_contaminated(docs, table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all remaining documents, placed in training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [("language identification", identified), ("exact deduplication", distinct), ("near-duplicate removal", dissimilar),
          ("benchmark decontamination", clean), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` and return the last one's result."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, tables_dir), f"{folder}/{i}")
    return docs
