"""Jobs that follow records over runs, and statistics kept per run."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidewater.operators import sketches as K
from tidewater.operators import snapshots as V
from tidewater.operators.silver import dedup_per_run
from tidewater.plans.inputs import Inputs
from tidewater.plans.silver import usable_rows
from tidewater.session import work_dir
from tidewater.sources import responses as R
from tidewater.sources.buckets import update_buckets
from tidewater.sources.envelopes import bronze_of
from tidewater.sources.sinks import read_runs, stored_runs, write_runs


def stale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose values have not changed over the last seven runs or more, to spot frozen feeds."""
    inp = Inputs(spark, tables_dir)
    return V.stale_records(V.digests(inp.wide(), inp.specs))


def copied_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records served again under another id within one run."""
    inp = Inputs(spark, tables_dir)
    return V.copied_records(V.digests(inp.wide(), inp.specs))


def failure_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each check's failing records, split into new, broken and lasting ones, and those fixed since."""
    inp = Inputs(spark, tables_dir)
    return V.failure_changes(inp.wide(with_check_columns=True), R.runs(inp.responses), inp.specs, inp.checks)


def currency_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in which nearly all prices of a source changed by one factor, as a switch of currency or unit does."""
    inp = Inputs(spark, tables_dir)
    spec = inp.spec("products")
    return V.price_shifts(dedup_per_run(bronze_of(inp.wide(["products"]), spec), spec))


def product_history(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Every version of each product with the runs it held for, merged into the history at ``out``.

    Runs may be loaded in any order, and again: each takes its place among
    the runs of its source.
    """
    inp = Inputs(spark, tables_dir)
    spec = inp.spec("products")
    values = [c for c in spec.columns if c != spec.id_column]
    rows = dedup_per_run(usable_rows(inp, "products"), spec)
    text = StructField("valid_from", StringType()), StructField("valid_to", StringType())
    schema = StructType([rows.schema[c] for c in ("source", *spec.columns)] + [*text, StructField("runs", LongType()), StructField("run_ids", ArrayType(StringType()))])
    covers = R.runs(inp.responses)
    # A source whose run has no usable product any more must lose that run too, so every covered source is touched.
    batch = covers.join(rows, ["run_id", "source"], "left").select("run_id", "source", *spec.columns)

    def merge(history: DataFrame, new: DataFrame) -> DataFrame:
        return V.merged_versions(history, new.filter(new[spec.id_column].isNotNull()), covers, ["source", spec.id_column], values)
    return update_buckets(spark, out or work_dir(spark, "product_history"), batch, schema, "source", merge).drop("run_ids")


def trailing_column_stats(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Distinct counts and quantiles of every bronze column over seven runs at a time, from sketches kept per run.

    The table at ``out`` holds each run's sketches; only the runs in hand are
    computed and replaced.
    """
    inp, path = Inputs(spark, tables_dir), out or work_dir(spark, "column_sketches")
    sketches = K.column_sketches(inp.wide(), R.runs(inp.responses), inp.specs)
    write_runs(sketches, path)
    run_ids = sorted({r["run_id"] for r in inp.responses.select("run_id").distinct().collect()} | set(stored_runs(spark, path)))
    return K.trailing_stats(read_runs(spark, path, sketches.schema), run_ids, inp.specs)
