"""Quality jobs over the landed responses: declared checks, row counts, reports, profiles."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import checks as C
from tidewater.operators import profile as P
from tidewater.operators import report as RP
from tidewater.operators.proposals import as_check_specs
from tidewater.operators.proposals import suggest_checks as suggested
from tidewater.operators.row_count import label_row_counts, row_counts
from tidewater.plans.inputs import Inputs
from tidewater.sources import responses as R
from tidewater.sources.envelopes import bronze_from_responses
from tidewater.session import checkpoint_root, work_dir
from tidewater.sources.sinks import written_runs


def suite_results(inp: Inputs, kinds=None, enabled_only: bool = True) -> DataFrame:
    wide = inp.wide(with_check_columns=True)
    return C.run_checks(wide, R.runs(inp.responses), inp.specs, inp.checks, kinds, enabled_only)


def expectation_suite(spark: SparkSession, tables_dir: str, history_path: Optional[str] = None) -> DataFrame:
    """Every enabled declared check for every run and source, from one scan of bronze.

    Checks read bronze as landed, before any row is rejected.  The results
    are appended to the quality history, where a rerun replaces the results
    of its own runs and sources, and read back from it.
    """
    inp = Inputs(spark, tables_dir)
    results = suite_results(inp).select(*C.RESULT_COLUMNS).withColumn("written_at", F.current_timestamp())
    return written_runs(results, history_path or work_dir(spark, "quality_history"), R.runs(inp.responses)).select(*C.RESULT_COLUMNS)


def check_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value checks (NULL, blank after trimming, NaN), enabled or not."""
    return suite_results(Inputs(spark, tables_dir), ["missing"], False).select(*C.RESULT_COLUMNS)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusive-bound checks on numeric columns, enabled or not."""
    return suite_results(Inputs(spark, tables_dir), ["range"], False).select(*C.RESULT_COLUMNS)


def check_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-match pattern checks (email by default), enabled or not."""
    return suite_results(Inputs(spark, tables_dir), ["format"], False).select(*C.RESULT_COLUMNS)


def check_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed-value checks, such as known categories, enabled or not."""
    return suite_results(Inputs(spark, tables_dir), ["in_set"], False).select(*C.RESULT_COLUMNS)


def labelled_row_counts(inp: Inputs) -> DataFrame:
    datasets = [s.dataset for s in inp.specs]
    counts = row_counts(inp.wide(), R.runs(inp.responses), datasets)
    return label_row_counts(counts, inp.specs)


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's bronze row count per dataset, labelled against bounds and the last 7 runs."""
    return labelled_row_counts(Inputs(spark, tables_dir))


def report_of(inp: Inputs) -> DataFrame:
    """The report, with checks and row counts from one pass over bronze."""
    suite, raw_counts = C.run_checks(inp.wide(with_check_columns=True), R.runs(inp.responses), inp.specs,
                                     inp.checks, with_counts=True)
    counts = label_row_counts(raw_counts, inp.specs)
    lines = RP.report_lines(suite.filter(~F.col("passed")), counts.filter(~F.col("passed")))
    return RP.quality_report(R.runs(inp.responses), lines, [s.dataset for s in inp.specs])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A plain-English report per run and source, ending in the ISSUES_FOUND verdict line."""
    return report_of(Inputs(spark, tables_dir))


def failure_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five smallest record ids failing each failed check of a run, from one pass over bronze."""
    inp = Inputs(spark, tables_dir)
    return C.failure_examples(inp.wide(), inp.specs, inp.checks)


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each envelope promises (its total) against the records landed."""
    inp = Inputs(spark, tables_dir)
    parsed = inp.chosen_envelopes().filter(F.col("parsed"))
    agg = (parsed.groupBy("run_id", "source", "dataset")
           .agg(F.max("total").alias("expected"),
                F.sum(F.coalesce(F.col("n_records"), F.lit(0))).alias("landed")))
    keys = inp.responses.select("run_id", "source", "dataset").distinct()
    out = keys.join(agg, ["run_id", "source", "dataset"], "left")
    landed = F.coalesce(F.when(F.col("landed") > 0, F.col("landed")), F.lit(0)).cast("bigint")
    return out.select("run_id", "source", "dataset", F.col("expected").cast("bigint"), landed.alias("landed"),
                      (F.col("expected").isNotNull() & (landed == F.col("expected"))).alias("passed"))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts whose user is absent from the same run's users feed.

    One keyed aggregation over both datasets on (run, source, user_id)
    counts carts and users per user id, so an orphan is a key with carts and
    no user: no join, and a user owning a large share of carts is one
    partially aggregated key.  Cart counts per run come from the same rows.
    """
    inp = Inputs(spark, tables_dir)
    wide = inp.wide(["orders", "users"])
    per_user = (wide.groupBy("run_id", "source", "user_id")
                .agg(F.count_if(F.col("dataset") == "orders").alias("carts"),
                     F.count_if(F.col("dataset") == "users").alias("users")))
    orphan = F.col("user_id").isNotNull() & (F.col("carts") > 0) & (F.col("users") == 0)
    per_run = per_user.groupBy("run_id", "source").agg(
        F.sum("carts").alias("orders_rows"),
        F.sum(F.when(orphan, F.col("carts")).otherwise(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_users"))
    out = R.runs(inp.responses).join(per_run, ["run_id", "source"], "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("run_id", "source", z("orders_rows"), z("orphan_rows"), z("orphan_users"),
                      (F.coalesce(F.col("orphan_rows"), F.lit(0)) == 0).alias("passed"))


def null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL count and NULL rate of every bronze column per run and source."""
    inp = Inputs(spark, tables_dir)
    return P.null_rates(inp.wide(), R.runs(inp.responses), inp.specs)


def schema_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze table's columns with 1-based position and declared type."""
    return P.schema_snapshot(Inputs(spark, tables_dir).table("dataset_specs"))


def etl_stats(spark: SparkSession, tables_dir: str, log_path: Optional[str] = None) -> DataFrame:
    """The documented run log: per run, source, dataset and column, position, type and null statistics.

    Each bronze table is read once per run (one aggregation over all of
    them); the statistics are written with the run log, by run.
    """
    inp = Inputs(spark, tables_dir)
    stats = P.etl_stats(P.null_rates(inp.wide(), R.runs(inp.responses), inp.specs),
                        P.schema_snapshot(inp.table("dataset_specs")))
    return written_runs(stats, f"{log_path or work_dir(spark, 'run_log')}/column_stats", R.runs(inp.responses))


#: A task counts the values of about so many pages, which it holds in memory.
PROFILED_PAGES = 5000


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distinct values, numeric range and mean, and string lengths per column and run.

    The number of tasks grows with that of pages, so a task's memory doesn't.
    """
    inp = Inputs(spark, tables_dir)
    parts = max(spark.sparkContext.defaultParallelism, inp.responses.count() // PROFILED_PAGES + 1)
    return P.column_profile(bronze_from_responses(inp.responses, inp.specs, parts=parts), inp.specs)


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent values of every string column over all runs."""
    inp = Inputs(spark, tables_dir)
    return P.top_values(inp.wide(), inp.specs)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids landed more than once in a run's snapshot, and whether the copies agree."""
    inp = Inputs(spark, tables_dir)
    return P.duplicate_records(inp.wide(), inp.specs)


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per bronze column over all runs (HyperLogLog++)."""
    inp = Inputs(spark, tables_dir)
    return P.approx_distinct_values(inp.wide(), inp.specs)


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of every numeric bronze column."""
    inp = Inputs(spark, tables_dir)
    return P.approx_quantiles(inp.wide(), inp.specs)


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter values (at least 1% of a column) from bounded per-task summaries."""
    inp = Inputs(spark, tables_dir)
    return P.approx_frequent_values(inp.wide(), inp.specs)


def record_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median of every numeric bronze column per run, with the change since the previous run."""
    inp = Inputs(spark, tables_dir)
    return P.value_drift(inp.wide(), inp.specs)


def suggest_checks(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Checks proposed from all past runs, with limits that the feeds' usual defects keep.

    Also written as declared checks under ``out``, all as warnings.
    """
    inp = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    proposals = suggested(inp.wide(), inp.specs).checkpoint()  # a row for each column and kind
    as_check_specs(proposals).write.mode("overwrite").parquet(out or f"{work_dir(spark, 'suggested_checks')}/check_specs")
    return proposals
