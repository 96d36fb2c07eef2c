"""The raw landing: one compact JSON document per line, by dataset and run.

Each line is ``{"source", "page", "response_id", "records", "body"}``, and
``"refetched": true`` for a page that a later repair fetched, with the
page's body as a string field, so even a body that is not valid JSON (kept
unchanged) stays on one line.  Valid bodies are made compact by removing raw
CR/LF characters, which JSON only allows between tokens, so the value is
unchanged.  Files are compressed, to about a sixth.  Bronze can be rebuilt
from this folder without refetching.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tidewater.sources.envelopes import parse_envelopes
from tidewater.sources.sinks import write_runs
from tidewater.specs import DatasetSpec

#: Bodies repeat their keys in every record, so plain text would fill the disk several times over.
LANDING_CODEC = "gzip"
LANDING_SCHEMA = StructType([
    StructField("source", StringType()), StructField("page", LongType()),
    StructField("response_id", LongType()), StructField("records", LongType()),
    StructField("body", StringType()), StructField("refetched", BooleanType()), StructField("dataset", StringType()), StructField("run_id", StringType())])


def landed_pages(chosen: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """(run_id, source, dataset, page, response_id, records, body) of each page's chosen response."""
    parsed = parse_envelopes(chosen, [replace(s, fields=s.fields[:1]) for s in specs])  # only the number of records is needed
    body = F.when(F.col("parsed"), F.regexp_replace("body", "[\\r\\n]+", "")).otherwise(F.col("body"))
    records = F.when(F.col("parsed"), F.size("records"))
    return parsed.select("run_id", "source", "dataset", "page", "response_id",
                         F.when(records >= 0, records).cast("bigint").alias("records"), body.alias("body"))


def write_landing(pages: DataFrame, path: str, covers: Optional[DataFrame] = None) -> None:
    """Write pages as JSON Lines under ``dataset=<d>/run_id=<r>``; a rerun replaces only what it ``covers``."""
    refetched = F.col("refetched") if "refetched" in pages.columns else F.lit(None).cast("boolean")
    write_runs(pages.select("source", "page", "response_id", "records", "body", refetched.alias("refetched"), "dataset", "run_id"),
               path, fmt="json", partition_by=("dataset", "run_id"), covers=covers, compression=LANDING_CODEC)


def read_landing(spark: SparkSession, path: str, run_ids: Optional[list[str]] = None, marked: bool = False) -> DataFrame:
    """The landing read back with its declared schema, pruned to ``run_ids`` when given; ``marked`` adds ``refetched``."""
    df = spark.read.schema(LANDING_SCHEMA).option("basePath", path).json(path)
    if run_ids is not None:
        df = df.filter(F.col("run_id").isin(run_ids))
    return df.select("run_id", "source", "dataset", "page", "response_id", "records", "body", *["refetched"] * marked)
