"""Erasing users from all stored tables: raw documents, recorded attempts, bronze, silver and rows set aside."""

from __future__ import annotations

from dataclasses import replace
from typing import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions.json_text import edit_records
from tidewater.functions.values import typed_value
from tidewater.session import checkpoint_root
from tidewater.sources.envelopes import parse_envelopes
from tidewater.sources.landing import LANDING_CODEC, LANDING_SCHEMA
from tidewater.sources.rewrite import StoredTable, finish, has_files, in_partitions, read_stored, replace_partitions
from tidewater.sources.sinks import child_names, saved
from tidewater.specs import DatasetSpec, spec_for

USERS = "users"
FEED = ["run_id", "source", "dataset"]


@F.pandas_udf(StringType())
def _edited(bodies: pd.Series, paths: pd.Series, hits: pd.Series, keys: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(b) else edit_records(b, p, {int(i) for i in h}, None if pd.isna(k) else k)
                      for b, p, h, k in zip(bodies, paths, hits, keys)], dtype=object)


def _user_specs(specs: list[DatasetSpec]) -> list[DatasetSpec]:
    """The datasets whose records name a user, each with that one field."""
    key = spec_for(specs, USERS).id_column
    return [replace(s, fields=tuple(f for f in s.fields if f.column_name == key)) for s in specs if key in s.columns]


def _by_dataset(specs: list[DatasetSpec], value) -> Column:
    return F.coalesce(*[F.when(F.col("dataset") == s.dataset, value(s)) for s in specs])


def searched_documents(rows: DataFrame, listed: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Each row as the struct ``row``, with the positions of listed users' records (``hits``) and whether it is ``unreadable``.

    ``listed`` has each source's user ids as an array.  Only documents of
    these sources that may name users are parsed.
    """
    named = _user_specs(specs)
    relevant = F.col("dataset").isin([s.dataset for s in named]) & F.col("ids").isNotNull()
    docs = (rows.select("run_id", "source", "dataset", "body", F.col("_metadata.file_path").alias("file"), F.struct(*rows.columns).alias("row"))
            .join(listed, "source", "left").withColumn("body", F.when(relevant, F.col("body"))))

    def position(record: Column, i: Column) -> Column:
        user = _by_dataset(named, lambda s: typed_value(record[s.fields[0].source_path], s.fields[0].data_type))
        return F.when(F.array_contains("ids", user), i)
    hits = F.coalesce(F.array_compact(F.transform("records", position)), F.array().cast("array<int>"))
    return parse_envelopes(docs, named).select(*FEED, "file", "row", hits.alias("hits"), (F.col("body").isNotNull() & ~F.col("parsed")).alias("unreadable"))


def without_users(searched: DataFrame, columns: list[str], specs: list[DatasetSpec]) -> DataFrame:
    """The documents' rows with the listed users' own records cut out, and references to them set to null.

    A document that can't be searched is gone; a recorded attempt stays, without its body.
    """
    named, hit = _user_specs(specs), F.size("hits") > 0
    key = _by_dataset(named, lambda s: F.lit(None if s.dataset == USERS else s.fields[0].source_path).cast("string"))
    body = _edited(F.when(hit, F.col("row.body")), _by_dataset(named, lambda s: F.lit(s.record_path)), "hits", key)
    new = {"body": F.when(hit, body).when(~F.col("unreadable"), F.col("row.body")),
           "records": F.col("row.records") - F.when(F.col("dataset") == USERS, F.size("hits")).otherwise(0) if "records" in columns else None}
    kept = searched if "attempt" in columns else searched.filter(~F.col("unreadable"))
    return kept.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in columns])


def _erase_documents(spark: SparkSession, table: StoredTable, listed: DataFrame, specs: list[DatasetSpec], journal: str, schema=None) -> DataFrame:
    """Erase from one table of documents; return what was changed per run, source and dataset."""
    rows = read_stored(spark, table, schema)
    searched = searched_documents(rows, listed, specs)
    n, own = F.size("hits"), F.col("dataset") == USERS
    counts = searched.groupBy(*FEED).agg(
        F.count_if(n > 0).alias("documents_changed"), F.count_if("unreadable").alias("documents_deleted"),
        F.sum(F.when(own, n).otherwise(0)).alias("users_removed"), F.sum(F.when(own, 0).otherwise(n)).alias("carts_cleared"),
        F.min("file").alias("file")).checkpoint()
    touched = F.col("documents_changed") + F.col("documents_deleted") > 0
    by = table.partition_by
    found = counts.groupBy(*by).agg(F.min("file").alias("file"), F.bool_or(touched).alias("touched")).filter("touched").collect()
    if found:
        before = {tuple(r[c] for c in by): r["file"] for r in found}
        part = searched_documents(in_partitions(rows, by, before), listed, specs)
        replace_partitions(without_users(part, rows.columns, specs), before, table, journal)
    return counts.filter(touched).drop("file")


def _erase_records(spark: SparkSession, table: StoredTable, dataset: str, listed: DataFrame, specs: list[DatasetSpec], journal: str) -> None:
    """Erase from one table of a dataset's typed records: users' rows go, other rows lose the reference."""
    key, by = spec_for(specs, USERS).id_column, table.partition_by
    rows = read_stored(spark, table)
    hit = F.coalesce(F.array_contains("ids", F.col(key)), F.lit(False))
    found = (rows.select(*by, "source", key, F.col("_metadata.file_path").alias("file")).join(listed, "source", "left")
             .groupBy(*by).agg(F.min("file").alias("file"), F.bool_or(hit).alias("touched")).filter("touched").collect())
    if found:
        before = {tuple(r[c] for c in by): r["file"] for r in found}
        part = in_partitions(rows, by, before).join(listed, "source", "left")
        part = part.filter(~hit) if dataset == USERS else part.withColumn(key, F.when(~hit, F.col(key)))
        replace_partitions(part.select(*rows.columns), before, table, journal)


def recorded_attempts(spark: SparkSession, out: str) -> list[StoredTable]:
    """Where ingestion and repairs under ``out`` keep the documents they fetched."""
    repairs = [f"{out}/repairs/{repair}/{part}" for repair in child_names(spark, f"{out}/repairs") for part in child_names(spark, f"{out}/repairs/{repair}")]
    return ([StoredTable(f"{out}/attempts/{part}", ("run_id",)) for part in child_names(spark, f"{out}/attempts")]
            + [StoredTable(path) for path in repairs])


def erase_users(spark: SparkSession, users: DataFrame, specs: list[DatasetSpec], landing: str, journal: str,
                attempts: Iterable[StoredTable] = (), records: Mapping[str, Iterable[StoredTable]] = {}) -> DataFrame:
    """Erase the given users, pairs of source and user_id, from everything that is stored.

    In the raw landing, and in recorded ``attempts``, their records are cut
    from the users' documents, and in other datasets' records, such as carts,
    the user's id becomes null; all else keeps its text.  A document that may
    name a user but isn't valid JSON is deleted.  ``records`` lists, by
    dataset, the bronze, silver and quarantine tables of typed records.
    Tables that were never written, or are empty, are passed over.

    Only partitions that hold a listed user are written anew, so a table
    rebuilt from the landing stays free of them.  New rows first go to
    ``journal``, a folder for this job alone: after a stop, call it again
    with the same arguments.  No other job should write these tables meanwhile.

    Returns, per run, source and dataset with changes, the documents changed
    and deleted in the landing, users removed and carts cleared by this call.
    """
    checkpoint_root(spark)
    finish(spark, journal)
    listed = saved(users.groupBy("source").agg(F.collect_set("user_id").alias("ids")), "listed")
    for table in filter(lambda t: has_files(spark, t), attempts):
        _erase_documents(spark, table, listed, specs, journal)
    for dataset, tables in records.items():
        for table in filter(lambda t: has_files(spark, t), tables):
            _erase_records(spark, table, dataset, listed, specs, journal)
    return _erase_documents(spark, StoredTable(landing, ("dataset", "run_id"), "json", LANDING_CODEC), listed, specs, journal, LANDING_SCHEMA)
