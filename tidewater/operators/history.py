"""The quality history: archived check results and what dashboards read from it.

The history keeps one row per (run_id, source, dataset, check_name,
column_name): a rerun's later write replaces the earlier one, exact copies
count once.  Trends, scorecards and rankings are windows and keyed
aggregations over it; each series is one row per run, so window partitions
stay small however many sources there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import safe_rate

HISTORY_KEY = ["run_id", "source", "dataset", "check_name", "column_name"]
HISTORY_COLUMNS = HISTORY_KEY + ["total_rows", "failed_rows", "observed", "threshold", "passed", "written_at"]

# The history as SQL over a view named check_results.
QUALITY_HISTORY_SQL = """
SELECT run_id, source, dataset, check_name, column_name, total_rows, failed_rows, observed,
       threshold, passed, written_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, source, dataset, check_name, column_name
                               ORDER BY written_at DESC, result_id DESC) AS rn
  FROM check_results) t
WHERE rn = 1
"""

_H = "(" + QUALITY_HISTORY_SQL + ")"

# One verdict per archived run and source.
HISTORY_VERDICTS_SQL = f"""
SELECT run_id, source, CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS n_failed,
       count(*) FILTER (WHERE NOT passed) > 0 AS issues_found,
       coalesce(list_sort(list_distinct(list(dataset) FILTER (WHERE NOT passed))), []::VARCHAR[])
         AS datasets_failed
FROM {_H} h GROUP BY run_id, source
"""

# Failure rate, change and seven-run moving figures per series.
QUALITY_TRENDS_SQL = f"""
WITH h AS (SELECT *, CASE WHEN total_rows = 0 THEN NULL
                          ELSE CAST(failed_rows AS DOUBLE) / total_rows END AS rate FROM {_H} x)
SELECT run_id, source, dataset, check_name, column_name, rate,
       rate - lag(rate) OVER w AS change,
       CASE WHEN sum(total_rows) OVER m = 0 THEN NULL
            ELSE CAST(sum(failed_rows) OVER m AS DOUBLE) / sum(total_rows) OVER m END AS moving_rate,
       CAST(count(*) FILTER (WHERE NOT passed) OVER m AS DOUBLE) / count(*) OVER m AS moving_fail_share
FROM h
WINDOW w AS (PARTITION BY source, dataset, check_name, column_name ORDER BY run_id),
       m AS (PARTITION BY source, dataset, check_name, column_name ORDER BY run_id
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# Per source and dataset: runs, checks, failures, pass rate, state of the latest run.
QUALITY_SCORECARD_SQL = f"""
WITH h AS {_H},
last AS (SELECT source, dataset, max(run_id) AS last_run FROM h GROUP BY source, dataset)
SELECT h.source, h.dataset, CAST(count(DISTINCT h.run_id) AS BIGINT) AS runs,
       CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed,
       CAST(count(*) - count(*) FILTER (WHERE NOT passed) AS DOUBLE) / count(*) AS pass_rate,
       max(last.last_run) AS last_run,
       CAST(count(*) FILTER (WHERE NOT passed AND h.run_id = last.last_run) AS BIGINT) AS last_failed
FROM h JOIN last ON h.source = last.source AND h.dataset = last.dataset
GROUP BY h.source, h.dataset
"""

# The ten checks with the highest failure rate overall.
TOP_FAILING_CHECKS_SQL = f"""
WITH g AS (
  SELECT dataset, check_name, column_name,
         CAST(sum(failed_rows) AS DOUBLE) / sum(total_rows) AS rate,
         CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed_runs
  FROM {_H} h GROUP BY dataset, check_name, column_name HAVING sum(total_rows) > 0)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, dataset, check_name, column_name NULLS FIRST) AS INTEGER) AS rank,
       dataset, check_name, column_name, rate, failed_runs
FROM g
QUALIFY rank <= 10
"""

# Days within the history's span on which a source has no results.
MISSING_RUNS_SQL = """
WITH span AS (SELECT CAST(min(run_id) AS DATE) AS lo, CAST(max(run_id) AS DATE) AS hi FROM check_results),
days AS (SELECT strftime(d, '%Y-%m-%d') AS run_id
         FROM span, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)),
src AS (SELECT DISTINCT source FROM check_results)
SELECT src.source, days.run_id FROM src, days
WHERE NOT EXISTS (SELECT 1 FROM check_results c WHERE c.source = src.source AND c.run_id = days.run_id)
"""

# One dashboard row per run day.
DAILY_QUALITY_OVERVIEW_SQL = f"""
WITH h AS {_H},
g AS (SELECT run_id, dataset, check_name, column_name,
             CAST(sum(failed_rows) AS DOUBLE) / nullif(sum(total_rows), 0) AS r
      FROM h WHERE check_name <> 'row_count' GROUP BY run_id, dataset, check_name, column_name),
w AS (SELECT run_id, dataset || ':' || check_name || ':' || column_name AS worst_check,
             row_number() OVER (PARTITION BY run_id ORDER BY r DESC, dataset, check_name, column_name) AS rn
      FROM g WHERE r IS NOT NULL),
d AS (SELECT run_id, CAST(count(DISTINCT source) AS BIGINT) AS sources,
             CAST(count(DISTINCT source) FILTER (WHERE NOT passed) AS BIGINT) AS sources_failing,
             CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed_checks,
             CAST(sum(failed_rows) FILTER (WHERE check_name <> 'row_count') AS DOUBLE)
               / nullif(sum(total_rows) FILTER (WHERE check_name <> 'row_count'), 0) AS failure_rate
      FROM h GROUP BY run_id)
SELECT d.run_id, sources, sources_failing, failed_checks, failure_rate, w.worst_check
FROM d LEFT JOIN w ON w.run_id = d.run_id AND w.rn = 1
"""


# How often each check flips between pass and fail from one result to the next.
CHECK_RESULT_CHURN_SQL = f"""
WITH p AS (SELECT dataset, check_name, column_name, passed,
                  lag(passed) OVER (PARTITION BY source, dataset, check_name, column_name ORDER BY run_id) AS before
           FROM {_H} h)
SELECT dataset, check_name, column_name, count(before) AS pairs,
       count(*) FILTER (WHERE passed <> before) AS flips,
       CASE WHEN count(before) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE passed <> before) AS DOUBLE) / count(before) END AS flip_rate
FROM p GROUP BY dataset, check_name, column_name
"""


def latest_results(results: DataFrame) -> DataFrame:
    """One row per history key: the latest written_at, then the highest result_id.

    A keyed ``max`` over (written_at, result_id, row) combines map-side, so
    reruns and copies of a hot key collapse before the shuffle.
    """
    order = F.struct(F.col("written_at"), F.col("result_id"),
                     *[F.col(c) for c in HISTORY_COLUMNS if c not in HISTORY_KEY and c != "written_at"])
    g = results.groupBy(*HISTORY_KEY).agg(F.max(order).alias("_best"))
    return g.select(*HISTORY_KEY, *[F.col(f"_best.{c}").alias(c) for c in HISTORY_COLUMNS if c not in HISTORY_KEY])


def history_verdicts(history: DataFrame) -> DataFrame:
    failed = ~F.col("passed")
    g = history.groupBy("run_id", "source").agg(
        F.count("*").cast("bigint").alias("checks"),
        F.count_if(failed).cast("bigint").alias("n_failed"),
        F.array_sort(F.collect_set(F.when(failed, F.col("dataset")))).alias("datasets_failed"))
    return g.select("run_id", "source", "checks", "n_failed", (F.col("n_failed") > 0).alias("issues_found"),
                    "datasets_failed")


def quality_trends(history: DataFrame, window: int = 7) -> DataFrame:
    series = ["source", "dataset", "check_name", "column_name"]
    w = Window.partitionBy(*series).orderBy("run_id")
    m = w.rowsBetween(-(window - 1), 0)
    rate = safe_rate(F.col("failed_rows"), F.col("total_rows"))
    return (history.withColumn("rate", rate)
            .withColumn("change", F.col("rate") - F.lag("rate").over(w))
            .withColumn("moving_rate", safe_rate(F.sum("failed_rows").over(m), F.sum("total_rows").over(m)))
            .withColumn("moving_fail_share",
                        F.sum(F.when(~F.col("passed"), 1).otherwise(0)).over(m) / F.count(F.lit(1)).over(m))
            .select("run_id", *series, "rate", "change", "moving_rate", "moving_fail_share"))


def quality_scorecard(history: DataFrame) -> DataFrame:
    """Per source and dataset; the latest run's failures come from a keyed max, no join."""
    failed = ~F.col("passed")
    g = history.groupBy("source", "dataset").agg(
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.count("*").cast("bigint").alias("checks"),
        F.count_if(failed).cast("bigint").alias("failed"),
        F.max("run_id").alias("last_run"))
    per_run = history.groupBy("source", "dataset", "run_id").agg(F.count_if(failed).alias("nf"))
    last = per_run.groupBy("source", "dataset").agg(F.max_by("nf", "run_id").cast("bigint").alias("last_failed"))
    return (g.join(last, ["source", "dataset"])
            .select("source", "dataset", "runs", "checks", "failed",
                    ((F.col("checks") - F.col("failed")) / F.col("checks")).alias("pass_rate"),
                    "last_run", "last_failed"))


def check_result_churn(history: DataFrame) -> DataFrame:
    """Per check over all sources: pairs of consecutive results of a source, and how many differ in pass or fail."""
    before = F.lag("passed").over(Window.partitionBy("source", "dataset", "check_name", "column_name").orderBy("run_id"))
    return (history.withColumn("_before", before).groupBy("dataset", "check_name", "column_name")
            .agg(F.count("_before").alias("pairs"), F.count_if(F.col("passed") != F.col("_before")).alias("flips"))
            .withColumn("flip_rate", safe_rate(F.col("flips"), F.col("pairs"))))


def quality_incidents(history: DataFrame) -> DataFrame:
    """Stretches of failed results of a series, which only a passed result ends.

    ``peak_rate`` is the highest failure share, NULL for row counts and where
    no result had rows.  ``is_open``: the series has no later result.
    """
    series = ["source", "dataset", "check_name", "column_name"]
    order = Window.partitionBy(*series).orderBy("run_id")
    rows = (history.withColumn("_passes", F.count_if("passed").over(order))
            .withColumn("_last", F.lead("run_id").over(order).isNull()).filter(~F.col("passed")))
    rate = F.when(F.col("check_name") != "row_count", safe_rate(F.col("failed_rows"), F.col("total_rows")))
    return (rows.groupBy(*series, "_passes").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.count("*").alias("failed_runs"),
        F.max(rate).alias("peak_rate"), F.bool_or("_last").alias("is_open")).drop("_passes"))


def top_failing_checks(history: DataFrame, k: int = 10) -> DataFrame:
    """The k (dataset, check, column) groups with the highest failure rate.

    ``orderBy().limit(k)`` keeps a top-k per task before merging; the rank
    window then runs over at most k rows.
    """
    g = (history.groupBy("dataset", "check_name", "column_name")
         .agg(F.sum("failed_rows").alias("f"), F.sum("total_rows").alias("t"),
              F.count_if(~F.col("passed")).cast("bigint").alias("failed_runs"))
         .filter(F.col("t") > 0)
         .withColumn("rate", F.col("f").cast("double") / F.col("t")))
    order = [F.col("rate").desc(), F.col("dataset"), F.col("check_name"), F.col("column_name").asc_nulls_first()]
    top = g.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "dataset", "check_name", "column_name", "rate", "failed_runs"))


def missing_runs(results: DataFrame) -> DataFrame:
    """Calendar days within the history's span on which a source wrote no result.

    The span is two scalars (computed by scalar subqueries); each source
    expands the calendar by ``explode(sequence(...))`` and an anti-join
    removes the days it has.
    """
    span = results.agg(F.min("run_id").alias("lo"), F.max("run_id").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    days = F.explode(F.sequence(F.to_date(lo), F.to_date(hi), F.expr("INTERVAL 1 DAY")))
    cal = (results.select("source").distinct().select("source", days.alias("_d"))
           .select("source", F.date_format("_d", "yyyy-MM-dd").alias("run_id")))
    have = results.select("source", "run_id").distinct()
    return cal.join(have, ["source", "run_id"], "left_anti")


def daily_quality_overview(history: DataFrame) -> DataFrame:
    failed = ~F.col("passed")
    not_rc = F.col("check_name") != "row_count"
    d = history.groupBy("run_id").agg(
        F.count_distinct("source").cast("bigint").alias("sources"),
        F.count_distinct(F.when(failed, F.col("source"))).cast("bigint").alias("sources_failing"),
        F.count_if(failed).cast("bigint").alias("failed_checks"),
        safe_rate(F.sum(F.when(not_rc, F.col("failed_rows"))), F.sum(F.when(not_rc, F.col("total_rows"))))
        .alias("failure_rate"))
    g = (history.filter(not_rc).groupBy("run_id", "dataset", "check_name", "column_name")
         .agg(safe_rate(F.sum("failed_rows"), F.sum("total_rows")).alias("r"))
         .filter(F.col("r").isNotNull()))
    # Highest rate first, then dataset, check and column ascending: the max of
    # (r, reversed names) under a keyed aggregation.
    worst = (g.groupBy("run_id").agg(F.min(F.struct((-F.col("r")).alias("nr"), "dataset", "check_name",
                                                    "column_name")).alias("_w"))
             .select("run_id", F.concat(F.col("_w.dataset"), F.lit(":"), F.col("_w.check_name"), F.lit(":"),
                              F.col("_w.column_name")).alias("worst_check")))
    return d.join(worst, "run_id", "left").select("run_id", "sources", "sources_failing", "failed_checks",
                                                   "failure_rate", "worst_check")
