"""Replacing partitions of stored tables by edited rows so that a stop at any point loses nothing.

Overwriting a partition first removes its files.  The new rows are therefore
written to a journal before, with the list of partitions they replace.  If
the job stops, ``finish`` replaces what it had not yet replaced.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Iterable, Optional
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.sources.sinks import child_names, codec, empty_partition, partition_files, path_exists


@dataclass(frozen=True)
class StoredTable:
    """Where a table lies, what it is partitioned by, its format, and the codec of new files if not the format's own."""

    path: str
    partition_by: tuple[str, ...] = ()
    fmt: str = "parquet"
    compression: Optional[str] = None


def has_files(spark: SparkSession, table: StoredTable) -> bool:
    """Whether the table was written and any file or partition of it is left."""
    return any(not name.startswith(("_", ".")) for name in child_names(spark, table.path))


def read_stored(spark: SparkSession, table: StoredTable, schema: Optional[StructType] = None) -> DataFrame:
    """The table with all columns that any of its files has; partition columns are strings."""
    if schema is None:
        found = spark.read.option("mergeSchema", "true").format(table.fmt).load(table.path).schema
        schema = StructType([StructField(f.name, StringType()) if f.name in table.partition_by else f for f in found])
    return spark.read.schema(schema).option("basePath", table.path).format(table.fmt).load(table.path)


def in_partitions(rows: DataFrame, by: tuple[str, ...], partitions: Iterable[tuple]) -> DataFrame:
    """The rows of the given partitions; no other partition's files are read."""
    return rows.filter(F.concat_ws("\0", *by).isin(["\0".join(p) for p in partitions])) if by else rows


def replace_partitions(new_rows: DataFrame, before: dict[tuple, str], table: StoredTable, journal: str) -> None:
    """Replace the partitions in ``before`` by ``new_rows``, all rows these are to have.

    ``before`` names one present file of each partition (see ``partition_files``).
    """
    spark = new_rows.sparkSession
    new_rows.write.mode("overwrite").parquet(f"{journal}/rows", compression="zstd")
    _note(spark, journal, asdict(table) | {"schema": new_rows.schema.json(), "before": [[list(p), f] for p, f in before.items()]})
    finish(spark, journal)


def _note(spark: SparkSession, journal: str, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.mode("overwrite").text(f"{journal}/state")


def finish(spark: SparkSession, journal: str) -> None:
    """Do the replacement that the journal holds, if any, and empty the journal.

    A partition that has other files than when the journal was written was
    replaced since, by this or another job, and is left as it is.
    """
    if path_exists(spark, f"{journal}/state/_SUCCESS"):
        state = json.loads(spark.read.text(f"{journal}/state").first()[0])
        if state:
            _replace(spark, f"{journal}/rows", state)
        _note(spark, journal, {})
    if path_exists(spark, f"{journal}/rows"):
        spark.createDataFrame([], "emptied boolean").write.mode("overwrite").parquet(f"{journal}/rows")


def _replace(spark: SparkSession, rows_path: str, state: dict) -> None:
    table = StoredTable(state["path"], tuple(state["partition_by"]), state["fmt"], state.get("compression"))
    schema = StructType.fromJson(json.loads(state["schema"]))
    by, rows = table.partition_by, spark.read.schema(schema).parquet(rows_path)
    open_files = {tuple(p): file for p, file in state["before"]}
    there = _files(spark, table, schema)
    if gone := [p for p, file in open_files.items() if urlsplit(file).path not in there]:  # only after a stop
        now = partition_files(in_partitions(read_stored(spark, table, schema), by, gone), by) if there else {}
        open_files = {p: file for p, file in open_files.items() if now.get(p) is None}
    if not open_files:
        return
    rows = in_partitions(rows, by, open_files)
    writer = rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**codec(table.compression)).format(table.fmt)
    (writer.partitionBy(*by) if by else writer).save(table.path)
    there = _files(spark, table, schema)
    for file in open_files.values():
        if urlsplit(file).path in there:  # no new rows came, so the old ones are still in place
            empty_partition(rows.drop(*by), file, table.fmt)


def _files(spark: SparkSession, table: StoredTable, schema: StructType) -> set[str]:
    """The paths of the table's files, from its listing alone."""
    return {urlsplit(f).path for f in read_stored(spark, table, schema).inputFiles()} if path_exists(spark, table.path) else set()
