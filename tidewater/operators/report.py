"""Plain-English run reports, model prompts, verdicts and alert messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import ALERT_SUBJECT, alert_flag, html_escape, verdict_flag

PROMPT_HEAD = (
    "You review the run log of a daily data load for data quality.\n"
    "Run log (JSON):\n")
PROMPT_TAIL = (
    "\n\nWrite a short plain-English summary of the load, then explain any data quality issues "
    "you see in the log.\n"
    "End with a last line that is only ISSUES_FOUND=True if there are issues, "
    "or only ISSUES_FOUND=False if the load is clean.")


def report_lines(failed_checks: DataFrame, failed_counts: DataFrame) -> DataFrame:
    """One (run_id, source, dataset, sort key, line) per failed check or row count."""
    checks = failed_checks.select(
        "run_id", "source", "dataset", F.lit(1).alias("_ord"), F.col("check_name").alias("_name"),
        F.format_string("%s: check %s on %s failed for %d of %d rows.", F.col("dataset"), F.col("check_name"),
                        F.coalesce(F.col("column_name"), F.lit("the row rule")),
                        F.col("failed_rows"), F.col("total_rows")).alias("line"))
    counts = failed_counts.select(
        "run_id", "source", "dataset", F.lit(0).alias("_ord"), F.lit("row_count").alias("_name"),
        F.format_string("%s: row count %d is %s against the expected range.", F.col("dataset"),
                        F.col("row_count"), F.col("label")).alias("line"))
    return checks.unionByName(counts)


def quality_report(run_grid: DataFrame, lines: DataFrame, datasets: list[str]) -> DataFrame:
    """(run_id, source, n_failed, issues_found, summary) for every run of ``run_grid``.

    Lines for failed checks come first, in dataset then check order, then a
    line per clean dataset, then the verdict line.  Per run the lines are
    bounded by the number of declared checks, so collecting them is safe.
    """
    per_run = (lines.groupBy("run_id", "source")
               .agg(F.count("*").alias("n_failed"),
                    F.array_sort(F.collect_list(F.struct("dataset", "_ord", "_name", "line"))).alias("_lines"),
                    F.collect_set("dataset").alias("_bad")))
    all_ds = F.array(*[F.lit(d) for d in sorted(datasets)])
    clean = F.transform(F.array_except(all_ds, F.coalesce(F.col("_bad"), F.array().cast("array<string>"))),
                        lambda d: F.concat(d, F.lit(": looks clean.")))
    failed_text = F.transform(F.coalesce(F.col("_lines"), F.array()), lambda x: x["line"])
    out = run_grid.select("run_id", "source").join(per_run, ["run_id", "source"], "left")
    n_failed = F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint")
    verdict = F.when(n_failed > 0, F.lit("ISSUES_FOUND=True")).otherwise(F.lit("ISSUES_FOUND=False"))
    body = F.concat(failed_text.cast("array<string>"), clean, F.array(verdict))
    return out.select("run_id", "source", n_failed.alias("n_failed"), (n_failed > 0).alias("issues_found"),
                      F.array_join(body, "\n").alias("summary"))


def audit_prompts(run_log: DataFrame, datasets: list[str]) -> DataFrame:
    """The request for the text model per run: the run log as JSON plus the instructions."""
    payload = F.to_json(F.struct(F.col("status"), *[F.col(f"{d}_rows") for d in datasets]))
    return run_log.select("run_id", "source", F.concat(F.lit(PROMPT_HEAD), payload, F.lit(PROMPT_TAIL)).alias("prompt"))


def with_verdicts(summaries: DataFrame) -> DataFrame:
    """Adds verdict, alert and current (latest created_at, then highest summary_id)."""
    w = Window.partitionBy("run_id", "source").orderBy(F.col("created_at").desc(), F.col("summary_id").desc())
    return (summaries
            .withColumn("verdict", verdict_flag(F.col("summary")))
            .withColumn("alert", alert_flag(F.col("summary")))
            .withColumn("current", F.row_number().over(w) == 1))


def current_summaries(summaries: DataFrame) -> DataFrame:
    """The current summary of each (run_id, source): latest created_at, then highest summary_id."""
    w = Window.partitionBy("run_id", "source").orderBy(F.col("created_at").desc(), F.col("summary_id").desc())
    return summaries.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def alert_messages(summaries: DataFrame, recipients: list[str]) -> DataFrame:
    """Outbox rows for summaries carrying the issue tag."""
    return (summaries.filter(alert_flag(F.col("summary")))
            .select("run_id", "source",
                    F.array(*[F.lit(r) for r in recipients]).cast("array<string>").alias("recipients"),
                    F.lit(ALERT_SUBJECT).alias("subject"),
                    F.concat(F.lit("<p>"), html_escape(F.col("summary")), F.lit("</p>")).alias("html_content")))
