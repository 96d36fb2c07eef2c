"""Jobs over the archived check history (check_results)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import history as H
from tidewater.plans.inputs import Inputs
from tidewater.session import work_dir
from tidewater.sources.sinks import read_runs, write_runs


def history_of(inp: Inputs) -> DataFrame:
    return H.latest_results(inp.table("check_results"))


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all archived results into a history table partitioned by run and read it back.

    The table is written with dynamic partition overwrite, so loading a run
    again replaces that run's results only.
    """
    inp = Inputs(spark, tables_dir)
    hist = history_of(inp)
    path = work_dir(spark, "quality_history")
    write_runs(hist, path)
    return read_runs(spark, path, hist.schema).select(*H.HISTORY_COLUMNS)


def history_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per archived run and source, from its stored check results."""
    return H.history_verdicts(history_of(Inputs(spark, tables_dir)))


def quality_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate, change since the previous run and seven-run moving figures per check series."""
    return H.quality_trends(history_of(Inputs(spark, tables_dir)))


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, checks, failures, pass rate and latest-run state per source and dataset."""
    return H.quality_scorecard(history_of(Inputs(spark, tables_dir)))


def check_result_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each check flips between pass and fail from one run to the next."""
    return H.check_result_churn(history_of(Inputs(spark, tables_dir)))


def top_failing_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten checks with the highest failure rate across all sources and runs."""
    return H.top_failing_checks(history_of(Inputs(spark, tables_dir)))


def missing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days within the history's span on which a source has no check results."""
    return H.missing_runs(Inputs(spark, tables_dir).table("check_results"))


def daily_quality_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard row per run day: failing sources, overall failure rate, worst check."""
    return H.daily_quality_overview(history_of(Inputs(spark, tables_dir)))


def landed_results(inp: Inputs) -> DataFrame:
    """Results computed for the landed runs, in history form.

    Declared checks are named by kind (rules by their name); two specs on one
    key keep the smaller spec_id.  Row counts appear as 'row_count' rows
    with failed_rows 0 or 1 and the dataset's min_rows as threshold.
    """
    from pyspark.sql import functions as F

    from tidewater.operators.checks import run_checks
    from tidewater.operators.row_count import _by_dataset, label_row_counts
    from tidewater.sources import responses as R
    suite, raw_counts = run_checks(inp.wide(with_check_columns=True), R.runs(inp.responses), inp.specs,
                                   inp.checks, with_counts=True)
    named = suite.select("run_id", "source", "dataset",
                         F.when(F.col("kind") == "rule", F.lit("rule")).otherwise(F.col("kind")).alias("check_name"),
                         F.when(F.col("kind") == "rule", F.col("check_name")).otherwise(F.col("column_name"))
                         .alias("column_name"),
                         "total_rows", "failed_rows", "observed", "threshold", "passed", "spec_id")
    fields = ["total_rows", "failed_rows", "observed", "threshold", "passed"]
    one = (named.groupBy(*H.HISTORY_KEY).agg(F.min_by(F.struct(*fields), "spec_id").alias("_r"))
           .select(*H.HISTORY_KEY, *[F.col(f"_r.{c}").alias(c) for c in fields]))
    counts = label_row_counts(raw_counts, inp.specs)
    rc = counts.select("run_id", "source", "dataset", F.lit("row_count").alias("check_name"),
                       F.lit(None).cast("string").alias("column_name"),
                       F.col("row_count").cast("bigint").alias("total_rows"),
                       F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failed_rows"),
                       F.col("row_count").cast("double").alias("observed"),
                       _by_dataset(inp.specs, lambda s: s.min_rows).cast("double").alias("threshold"), "passed")
    return one.unionByName(rc)


def combined_history(inp: Inputs) -> DataFrame:
    """The archived history plus the landed runs' results; on a shared key the new row wins."""
    from pyspark.sql import functions as F
    fields = ["total_rows", "failed_rows", "observed", "threshold", "passed"]
    old = history_of(inp).select(*H.HISTORY_KEY, *fields, F.lit(0).alias("_new"))
    new = landed_results(inp).select(*H.HISTORY_KEY, *fields, F.lit(1).alias("_new"))
    g = old.unionByName(new).groupBy(*H.HISTORY_KEY).agg(F.max_by(F.struct(*fields), "_new").alias("_r"))
    return g.select(*H.HISTORY_KEY, *[F.col(f"_r.{c}").alias(c) for c in fields])


def quality_trends_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends over the archived history continued by the results of the landed runs."""
    return H.quality_trends(combined_history(Inputs(spark, tables_dir)))


def quality_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive failed results of a check as one incident each, over the archived and the landed runs."""
    return H.quality_incidents(combined_history(Inputs(spark, tables_dir)))


def row_count_labels_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count labels of landed runs with a baseline reaching back into the archived history."""
    from pyspark.sql import functions as F

    from tidewater.operators.row_count import label_row_counts, row_counts
    from tidewater.sources import responses as R
    inp = Inputs(spark, tables_dir)
    datasets = [s.dataset for s in inp.specs]
    landed = row_counts(inp.wide(), R.runs(inp.responses), datasets).withColumn("_new", F.lit(1))
    archived = (history_of(inp).filter(F.col("check_name") == "row_count")
                .select("run_id", "source", "dataset", F.col("total_rows").alias("row_count"), F.lit(0).alias("_new")))
    series = (archived.unionByName(landed).groupBy("run_id", "source", "dataset")
              .agg(F.max_by(F.struct("row_count", "_new"), "_new").alias("_r"))
              .select("run_id", "source", "dataset", "_r.row_count", "_r._new"))
    labelled = label_row_counts(series, inp.specs, keep=("_new",))
    return labelled.filter(F.col("_new") == 1).drop("_new")
