"""Written intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back, so that later steps never recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str | Column], folder: str, group: str | None = None) -> DataFrame:
    """Add ``nth``, each row's place from 0 in the global order, or in that of its ``group``.

    Rows are laid in ranges of the order and written; counts of the ranges
    before give each range its first number, so no group is gathered.  Nulls
    come first unless the order says otherwise.  Rows equal in all of ``order`` are numbered in any order.
    """
    keys = [group, *order] if group else order
    ranged = saved(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), folder)
    same = [group] if group else []
    counts = ranged.groupBy("_range", *same).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*same).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range and group
    firsts = counts.select("_range", *[F.col(c).alias(f"_{c}") for c in same], F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_range", *same).orderBy(*order))
    ranks = ranged.withColumn("_within", within)
    on = ranks["_range"] == firsts["_range"]
    for c in same:
        on = on & ranks[c].eqNullSafe(firsts[f"_{c}"])
    return ranks.join(firsts, on).select(*[ranks[c] for c in df.columns], (F.col("_first") + F.col("_within") - 1).alias("nth"))


def without_rows(docs: DataFrame, dropped: Callable[[DataFrame, str], DataFrame], id_col: str, text_col: str, folder: str) -> DataFrame:
    """The rows of ``docs`` that ``dropped`` doesn't name, with all their columns.

    ``dropped`` gets documents and the column that tells them apart, and
    returns that column of those to drop.  It is the id or, where ids are missing or
    repeat, the row's number in their order, rows without an id last: so no
    row is dropped for another that shares its id.
    """
    total, ids = docs.agg(F.count("*"), F.count_distinct(id_col)).first()
    if total == ids:
        return docs.join(dropped(docs, id_col), id_col, "left_anti")
    rows = numbered(docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias(text_col)),
                    [F.col("id").asc_nulls_last(), text_col], folder).select("row", text_col, F.col("nth").alias("_row"))
    return rows.join(dropped(rows, "_row"), "_row", "left_anti").select("row.*")
