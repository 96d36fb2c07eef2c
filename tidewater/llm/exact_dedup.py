"""Exact duplicates: grouped by a 128-bit content hash, then compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved, without_rows
from tidewater.session import work_dir


def normalised(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


#: Rows of a group are dealt to so many keys, by their ids, so that no task gets a large group whole.
SALTS = 1024


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Documents are equal when their texts are, after white space runs are made
    single spaces.  The smallest id of a group stays (``keep_id``).  Null texts
    count as empty.  Rows without an id never stay while their group has an
    id; a group of such rows only has a null ``keep_id`` and is kept.  Rows
    that repeat an id and a text are all kept or all dropped.

    Groups form on narrow rows.  Where a hash has two rows or more, its texts
    are all equal if the smallest and the largest are; both are combined
    before they are shuffled.  Texts that share a hash and differ are grouped
    again by the text itself.  A group's result reaches its rows by hash and
    salt, so the rows of a large group are spread over tasks.
    """
    folder = work_dir(docs.sparkSession, "exact-dedup")
    text = normalised(F.col(text_col))
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), content_hash(text).alias("hash")).withColumn("salt", salt)
    digests = saved(rows.select("id", "hash", "salt", F.sha2("text", 256).alias("text_sha256")), f"{folder}/digests")
    shares = digests.groupBy("hash", "salt").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    groups = shares.groupBy("hash").agg(F.min("least").alias("keep_id"), F.sum("n").alias("group_size")).filter("group_size > 1")
    repeated = saved(shares.select("hash", "salt").join(groups, "hash"), f"{folder}/repeated")

    # Sorted and merged at every size: the plan never depends on how many copies happen to fit into memory.
    texts = rows.join(repeated.select("hash", "salt").hint("merge"), ["hash", "salt"]).groupBy("hash").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    differing = saved(texts.filter("low != high").select("hash"), f"{folder}/differing")
    out = digests.join(repeated, ["hash", "salt"], "left").withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
    if not differing.isEmpty():
        own = (rows.join(differing, "hash", "left_semi").groupBy("hash", "text").agg(F.min("id").alias("own_id"), F.count("*").alias("own_size"))
               .select("hash", F.sha2("text", 256).alias("text_sha256"), "own_id", "own_size"))
        alone = F.col("own_size").isNotNull()
        out = (out.join(own, ["hash", "text_sha256"], "left")
               .withColumn("keep_id", F.when(alone, F.col("own_id")).otherwise(F.col("keep_id")))
               .withColumn("group_size", F.coalesce("own_size", "group_size")))
    return out.select(F.col("id").alias(id_col), "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns: one row of each text."""
    def dropped(rows: DataFrame, key: str) -> DataFrame:
        return exact_duplicates(rows, key, text_col).filter("not kept").select(key)
    return without_rows(docs, dropped, id_col, text_col, f"{work_dir(docs.sparkSession, 'exact-dedup')}/numbered")
