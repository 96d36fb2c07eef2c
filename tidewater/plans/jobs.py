"""End-to-end jobs: raw to bronze with a run log, landing and rebuild, sinks, audit and alerts.

Outputs go under a folder the caller names, or, for the (spark, tables_dir)
entry points, under a fresh folder below the session's checkpoint root.
Every output is partitioned by run so a rerun replaces only its own run.
"""

from __future__ import annotations

from typing import Callable, Optional

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.operators import checks as C
from tidewater.operators import report as RP
from tidewater.operators.checks import extra_fields_for_checks
from tidewater.operators.row_count import label_new_counts, row_counts
from tidewater.plans.bronze import corrupt_responses
from tidewater.plans.inputs import Inputs
from tidewater.plans.summaries import DEFAULT_RECIPIENTS
from tidewater.session import checkpoint_root, work_dir
from tidewater.sources import responses as R
from tidewater.sources.envelopes import bronze_from_responses, bronze_of, column_types, wide_bronze
from tidewater.sources.landing import landed_pages, read_landing, write_landing
from tidewater.sources.sinks import covered_rows, read_runs, read_runs_or_empty, replace_run, saved, stored_runs, write_runs, written_runs
from tidewater.specs import CheckSpec, DatasetSpec

_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def bronze_schema(spec: DatasetSpec) -> StructType:
    """Declared schema of one bronze table: run_id, source and the record columns."""
    return StructType([StructField("run_id", StringType()), StructField("source", StringType())]
                      + [StructField(f.column_name, _TYPES[f.data_type]) for f in spec.fields])


def wide_schema(specs: list[DatasetSpec], extra=None) -> StructType:
    cols = column_types(specs, extra)
    return StructType([StructField("source", StringType())]
                      + [StructField(c, _TYPES[t]) for c, t in cols.items()]
                      + [StructField("dataset", StringType()), StructField("run_id", StringType())])


def write_bronze(wide: DataFrame, root: str, covers: Optional[DataFrame] = None, arranged: bool = False) -> None:
    """Write every dataset's bronze rows in one pass: ``root/dataset=<d>/run_id=<r>``.

    One scan of the landed bodies feeds all tables; ``root/dataset=<d>`` is
    that dataset's table, partitioned by run.  Only the runs and sources in
    ``covers`` are replaced, or, without it, the run partitions present.
    """
    cols = [c for c in wide.columns if c not in ("dataset", "run_id", "source", "page", "response_id", "pos")]
    write_runs(wide.select("source", *cols, "dataset", "run_id"), root, partition_by=("dataset", "run_id"), covers=covers, arranged=arranged)


def read_bronze(spark: SparkSession, root: str, spec: DatasetSpec, run_ids: Optional[list[str]] = None) -> DataFrame:
    """One bronze table read back with its declared schema."""
    path = f"{root.rstrip('/')}/dataset={spec.dataset}"
    schema = StructType([f for f in bronze_schema(spec).fields if f.name not in ("run_id", "source")]
                        + [StructField("run_id", StringType()), StructField("source", StringType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if run_ids is not None:
        df = df.filter(F.col("run_id").isin(run_ids))
    return df.select(*bronze_schema(spec).fieldNames())


def read_wide(spark: SparkSession, root: str, specs: list[DatasetSpec], extra=None) -> DataFrame:
    """All bronze tables read back as one multi-dataset frame (for checks and profiles)."""
    return (spark.read.schema(wide_schema(specs, extra)).option("basePath", root).parquet(root)
            .filter(F.col("dataset").isin([s.dataset for s in specs])))


def run_log(counts: DataFrame, run_grid: DataFrame, datasets: list[str], status: str = "SUCCESS") -> DataFrame:
    """(run_id, source, status, <dataset>_rows...) with 0 for datasets without rows."""
    piv = counts.groupBy("run_id", "source").pivot("dataset", datasets).agg(F.sum("rows"))
    out = run_grid.join(piv, ["run_id", "source"], "left")
    return out.select("run_id", "source", F.lit(status).alias("status"),
                      *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(f"{d}_rows") for d in datasets])


def bronze_counts(spark: SparkSession, root: str, specs: list[DatasetSpec]) -> DataFrame:
    """(run_id, source, dataset, rows) of the written bronze tables (partition columns only)."""
    wide = spark.read.schema(StructType([StructField("dataset", StringType()), StructField("run_id", StringType()),
                                         StructField("source", StringType())])) \
        .option("basePath", root).parquet(root)
    return wide.groupBy("run_id", "source", "dataset").agg(F.count("*").alias("rows"))


def _failed_log(run_grid: DataFrame, datasets: list[str]) -> DataFrame:
    return run_grid.select("run_id", "source", F.lit("FAILED").alias("status"),
                           *[F.lit(None).cast("bigint").alias(f"{d}_rows") for d in datasets])


def transform_to_bronze(spark: SparkSession, responses: DataFrame, specs: list[DatasetSpec],
                        checks: list[CheckSpec], out: str) -> DataFrame:
    """Parse the landed responses with declared schemas, write bronze and the run log.

    Returns the run log.  If a write fails, the runs are logged FAILED and
    the error is raised.
    """
    datasets = [s.dataset for s in specs]
    grid = saved(R.runs(responses), "runs")
    try:
        wide = bronze_from_responses(responses, specs, extra_fields_for_checks(specs, checks))
        write_bronze(wide, f"{out}/bronze", grid)
        log = run_log(bronze_counts(spark, f"{out}/bronze", specs), grid, datasets)
        write_runs(log, f"{out}/run_log", covers=grid)
    except Exception:
        write_runs(_failed_log(grid, datasets), f"{out}/run_log", covers=grid)
        raise
    return covered_rows(read_runs(spark, f"{out}/run_log", log.schema), grid).select(*log.columns)


def raw_to_bronze(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """The transform job: landed pages to bronze orders, products and users, plus the run log."""
    inp = Inputs(spark, tables_dir)
    log = transform_to_bronze(spark, inp.responses, inp.specs, inp.checks, out or work_dir(spark, "raw_to_bronze"))
    return log.select("run_id", "source", "status", *[f"{s.dataset}_rows" for s in inp.specs])


def land_raw_pages(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Land each page's chosen successful response as one compact JSON line, by dataset and run."""
    inp = Inputs(spark, tables_dir)
    path, grid = out or work_dir(spark, "landing"), inp.runs
    write_landing(landed_pages(inp.chosen(), inp.specs), path, grid)
    return covered_rows(read_landing(spark, path), grid).select("run_id", "source", "dataset", "page", "records", "body")


def rebuild_from_landing(spark: SparkSession, landing: str, bronze_root: str, specs: list[DatasetSpec],
                         run_ids: Optional[list[str]] = None) -> DataFrame:
    """Rebuild bronze for ``run_ids`` (default all) from the raw landing only.

    Other runs' bronze partitions are left as they were.  Returns
    (run_id, source, dataset, rows) of the rebuilt runs.
    """
    pages = read_landing(spark, landing, run_ids)
    wide = wide_bronze(pages, specs)
    write_bronze(wide, bronze_root, R.runs(pages))
    counts = bronze_counts(spark, bronze_root, specs)
    if run_ids is not None:
        counts = counts.filter(F.col("run_id").isin(run_ids))
    return counts.select("run_id", "source", "dataset", F.col("rows").cast("bigint"))


def rebuild_bronze(spark: SparkSession, tables_dir: str, run_ids: Optional[list[str]] = None, out: Optional[str] = None) -> DataFrame:
    """Land the raw pages, then rebuild bronze for the chosen runs from that landing alone."""
    inp = Inputs(spark, tables_dir)
    root = out or work_dir(spark, "rebuild")
    write_landing(landed_pages(inp.chosen(), inp.specs), f"{root}/landing", inp.runs)
    return rebuild_from_landing(spark, f"{root}/landing", f"{root}/bronze", inp.specs, run_ids)


def bronze_json_sink(spark: SparkSession, tables_dir: str, single_file: bool = False, out: Optional[str] = None) -> DataFrame:
    """Bronze orders written as JSON Lines, one folder per run, and read back with the declared schema.

    A rerun over the same ``out`` replaces its runs' folders, also where they have no rows any more.
    """
    inp = Inputs(spark, tables_dir)
    spec = inp.spec("orders")
    return written_runs(bronze_of(inp.wide(["orders"]), spec), out or work_dir(spark, "bronze_orders_json"), inp.runs,
                        fmt="json", single_file=single_file)


def bronze_parquet_sink(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Bronze orders, products and users written as Parquet by run, and counted back; a rerun replaces its own runs and sources."""
    inp = Inputs(spark, tables_dir)
    root, grid = out or work_dir(spark, "bronze_parquet"), inp.runs
    write_bronze(inp.wide(), root, grid)
    counts = covered_rows(bronze_counts(spark, root, inp.specs), grid)
    return counts.select("dataset", "run_id", "source", F.col("rows").cast("bigint"))


def empty_run(spark: SparkSession, bronze_root: str, spec: DatasetSpec, run_id: str) -> None:
    """Rewrite one run of one bronze table with zero rows: the run is left empty."""
    replace_run(spark.createDataFrame([], bronze_schema(spec)), f"{bronze_root}/dataset={spec.dataset}", run_id)


def corrupt_records(spark: SparkSession, tables_dir: str, out: Optional[str] = None) -> DataFrame:
    """Quarantine unparsable or mistyped successful responses; the rest still load."""
    return written_runs(corrupt_responses(spark, tables_dir), out or work_dir(spark, "quarantine_responses"), Inputs(spark, tables_dir).runs)


def send_alerts(spark: SparkSession, tables_dir: str, recipients: Optional[list[str]] = None,
                out: Optional[str] = None) -> DataFrame:
    """Queue one email per run and source whose current summary contains the issue tag.

    Given the same outbox ``out`` again, a rerun replaces the messages of the
    runs and sources it has summaries of: it never queues a second one, and
    withdraws those whose summary no longer has the tag.
    """
    inp = Inputs(spark, tables_dir)
    summaries = RP.current_summaries(inp.table("run_summaries"))
    msgs = RP.alert_messages(summaries, list(recipients or DEFAULT_RECIPIENTS))
    path = out or work_dir(spark, "outbox")
    write_runs(msgs, path, covers=summaries.select("run_id", "source"))
    return read_runs(spark, path, msgs.schema).select(*msgs.columns)


def _run_log_of(inp: Inputs) -> DataFrame:
    datasets = [s.dataset for s in inp.specs]
    counts = row_counts(inp.wide(), R.runs(inp.responses), datasets).withColumnRenamed("row_count", "rows")
    return run_log(counts, R.runs(inp.responses), datasets)


def stored_run_log(spark: SparkSession, path: str, inp: Inputs) -> DataFrame:
    """The written run log of the runs and sources in hand; empty if none was written."""
    counts = [StructField(f"{s.dataset}_rows", LongType()) for s in inp.specs]
    schema = StructType([StructField(c, StringType()) for c in ("run_id", "source", "status")] + counts)
    return covered_rows(read_runs_or_empty(spark, path, schema), R.runs(inp.responses))


def audit_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text-model request per run: the run log as JSON plus instructions for summary and verdict."""
    inp = Inputs(spark, tables_dir)
    return RP.audit_prompts(_run_log_of(inp), [s.dataset for s in inp.specs])


SUMMARY_SCHEMA = "run_id string, source string, model string, summary string, finish_reason string"


def summarize(prompts: DataFrame, complete: Callable[[str, str, int], tuple[str, str]],
              model: str, max_tokens: int = 300) -> DataFrame:
    """Ask a text model for each prompt, a batch of prompts per task.

    ``complete(system, prompt, max_tokens)`` returns (text, finish_reason).
    Replies are stripped; errors come back as rows with finish_reason
    'error' instead of failing the job.  Spark may rerun a task, so the
    caller writes the result before anything reads it.
    """
    system = "Summarise the failed checks of one ingestion run for its owners, and end with the verdict line of the report."

    def call(batches):
        for pdf in batches:
            texts, reasons = [], []
            for p in pdf["prompt"]:
                try:
                    t, r = complete(system, p, max_tokens)
                    texts.append(t.strip() if t is not None else None)
                    reasons.append(r)
                except Exception as e:  # one failed call must not fail the run
                    texts.append(None)
                    reasons.append("error: " + type(e).__name__)
            yield pd.DataFrame({"run_id": pdf["run_id"], "source": pdf["source"], "model": model,
                                "summary": texts, "finish_reason": reasons})
    return prompts.select("run_id", "source", "prompt").mapInPandas(call, SUMMARY_SCHEMA)


def audit_run(spark: SparkSession, tables_dir: str,
              complete: Optional[Callable[[str, str, int], tuple[str, str]]] = None,
              model: str = "computed-report", run_log_path: Optional[str] = None, out: Optional[str] = None) -> DataFrame:
    """The audit job: run log to prompt to summary, saved per run and source.

    Without a model client the summary is the computed plain-English report,
    whose last line is the verdict; with one, the prompts go to ``complete``.
    Their run log is read from ``run_log_path``, where the daily job or
    ``raw_to_bronze`` keeps it, or else counted from the responses.  A run
    without a log gets no summary.
    """
    inp = Inputs(spark, tables_dir)
    if complete is None:
        from tidewater.plans.quality import report_of
        summaries = report_of(inp).select("run_id", "source", F.lit(model).alias("model"), "summary",
                                    F.lit("stop").alias("finish_reason"))
    else:
        log = _run_log_of(inp) if run_log_path is None else stored_run_log(spark, run_log_path, inp)
        summaries = summarize(RP.audit_prompts(log, [s.dataset for s in inp.specs]), complete, model)
    return written_runs(summaries, out or work_dir(spark, "summaries"), inp.runs)


#: Earlier runs that a row count is compared with.
LOOKBACK = 7


def preceding_counts(spark: SparkSession, path: str, schema: StructType, grid: DataFrame, datasets: list[str]) -> DataFrame:
    """(run_id, source, dataset, row_count) of the stored runs that the runs in ``grid`` are compared with.

    Reads the last seven stored runs before these, and older ones only for
    feeds that some of the seven lack.
    """
    first, last = grid.agg(F.min("run_id"), F.max("run_id")).first()
    stored = [r for r in stored_runs(spark, path) if last is not None and r < last]
    if not stored:
        return spark.createDataFrame([], "run_id string, source string, dataset string, row_count long")

    def counts(run_ids: list[str]) -> DataFrame:
        rows = read_runs(spark, path, schema, run_ids=run_ids).filter("check_name = 'row_count'")
        return (rows.join(grid.select("source").distinct(), "source", "left_semi").join(grid, ["run_id", "source"], "left_anti")
                .select("run_id", "source", "dataset", F.col("total_rows").alias("row_count")))

    older = [r for r in stored if r < first]
    recent, rest = counts(older[-LOOKBACK:] + [r for r in stored if r >= first]), older[:-LOOKBACK]
    if not rest:
        return recent
    full = recent.filter(F.col("run_id") < first).groupBy("source", "dataset").count().filter(F.col("count") >= LOOKBACK)
    feeds = grid.select("source", F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset")).distinct()
    lacking = feeds.join(full, ["source", "dataset"], "left_anti")
    if lacking.isEmpty():
        return recent
    nth = F.row_number().over(Window.partitionBy("source", "dataset").orderBy(F.desc("run_id")))
    return recent.unionByName(counts(rest).join(lacking, ["source", "dataset"], "left_semi")
                              .withColumn("_nth", nth).filter(F.col("_nth") <= LOOKBACK).select(*recent.columns))


def rebuild_runs(spark: SparkSession, out: str, grid: DataFrame, specs: list[DatasetSpec], checks: list[CheckSpec]) -> None:
    """Write the bronze rows of the runs and sources in ``grid`` anew from their landed pages."""
    pages = covered_rows(read_landing(spark, f"{out}/landing"), grid)
    write_bronze(wide_bronze(pages, specs, extra_fields_for_checks(specs, checks)), f"{out}/bronze", grid, arranged=True)


def check_runs(spark: SparkSession, out: str, grid: DataFrame, specs: list[DatasetSpec], checks: list[CheckSpec]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check the written bronze rows of the runs and sources in ``grid`` and replace their results in the quality history.

    Returns these results as stored, the labelled row counts and the plain ones.
    """
    datasets = [s.dataset for s in specs]
    wide = covered_rows(read_wide(spark, f"{out}/bronze", specs, extra_fields_for_checks(specs, checks)), grid)
    results, raw_counts = C.run_checks(wide, grid, specs, checks, with_counts=True)
    history_schema = StructType([StructField("run_id", StringType()), StructField("source", StringType()), StructField("dataset", StringType()),
                                 StructField("check_name", StringType()), StructField("total_rows", LongType())])
    checkpoint_root(spark)
    earlier = preceding_counts(spark, f"{out}/quality_history", history_schema, grid, datasets).checkpoint()  # its files may be replaced below
    counts = label_new_counts(raw_counts, earlier, specs, lookback=LOOKBACK)
    history = (results.select(*C.RESULT_COLUMNS).unionByName(
        counts.select("run_id", "source", "dataset", F.lit("row_count").alias("check_name"),
                      F.lit(None).cast("string").alias("column_name"), F.col("row_count").alias("total_rows"),
                      F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failed_rows"),
                      F.col("row_count").cast("double").alias("observed"),
                      F.lit(None).cast("double").alias("threshold"), "passed"))
        .withColumn("written_at", F.current_timestamp()))
    return written_runs(history, f"{out}/quality_history", grid), counts, raw_counts


def daily_quality_run(spark: SparkSession, tables_dir: str, out: Optional[str] = None,
                      recipients: Optional[list[str]] = None) -> DataFrame:
    """The daily job per source: land, bronze, checks, history, run log, report, alerts.

    Each stage reads what the previous one wrote, and only the runs and
    sources that ``api_responses`` holds: earlier days under ``out`` are
    not rewritten, and a rerun of one source replaces that source alone.  Of
    earlier days only the last row counts are read, which the new ones are
    compared with: run by run gives the same labels as all runs at once.  Checks read bronze before any row is rejected.  A failing
    stage logs FAILED for the runs, with its error, and re-raises.
    """
    inp = Inputs(spark, tables_dir)
    out = out or work_dir(spark, "daily")
    specs, checks = inp.specs, inp.checks
    datasets = [s.dataset for s in specs]
    grid = inp.runs
    stage = "land"
    try:
        write_landing(landed_pages(inp.chosen(), specs), f"{out}/landing", grid)
        stage = "bronze"
        rebuild_runs(spark, out, grid, specs, checks)
        stage = "checks"
        hist, counts, raw_counts = check_runs(spark, out, grid, specs, checks)
        stage = "report"
        failed_checks = hist.filter((F.col("check_name") != "row_count") & ~F.col("passed"))
        failed_counts = counts.filter(~F.col("passed"))
        report = RP.quality_report(grid, RP.report_lines(failed_checks, failed_counts), datasets)
        write_runs(report, f"{out}/reports", covers=grid)
        stage = "alerts"
        rep = covered_rows(read_runs(spark, f"{out}/reports", report.schema), grid)
        write_runs(RP.alert_messages(rep, list(recipients or DEFAULT_RECIPIENTS)), f"{out}/outbox", covers=grid)
        stage = "run_log"
        # the checks counted the written bronze rows of every run, empty ones included
        log = run_log(raw_counts.withColumnRenamed("row_count", "rows"), grid, datasets).withColumn("error", F.lit(None).cast("string"))
        write_runs(log, f"{out}/run_log", covers=grid)
    except Exception as e:
        write_runs(_failed_log(grid, datasets).withColumn("error", F.lit(f"{stage}: {e}")), f"{out}/run_log", covers=grid)
        raise
    log = covered_rows(read_runs(spark, f"{out}/run_log", log.schema), grid)
    rep = read_runs(spark, f"{out}/reports", report.schema)
    return (log.join(rep, ["run_id", "source"], "left")
            .select("run_id", "source", *[f"{d}_rows" for d in datasets],
                    F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint").alias("failed_checks"),
                    F.coalesce(F.col("issues_found"), F.lit(False)).alias("issues_found")))
