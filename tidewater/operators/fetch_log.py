"""Fetch-log analysis: page outcomes, landing manifests, source health, paging gaps.

These read only the narrow columns of the fetch log (never the bodies), so
the scans prune the large body column away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import utc_midnight
from tidewater.sources.responses import PAGE_KEY

# The fetch log as SQL over a view named api_responses: one outcome per page.
FETCH_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT response_id, run_id, source, dataset, page, requested_at, http_status
           FROM api_responses),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, source, dataset, page
                               ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM r)
SELECT run_id, source, dataset, page,
       CAST(count(DISTINCT response_id) AS BIGINT) AS attempts,
       coalesce(bool_or(http_status = 200), false) AS succeeded,
       max(CASE WHEN rn = 1 THEN http_status END) AS final_status,
       (NOT coalesce(bool_or(http_status = 200), false)) AND count(DISTINCT response_id) >= 3 AS exhausted,
       min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at
FROM ranked
GROUP BY run_id, source, dataset, page
"""

# Per run, source and dataset: pages landed and missing, and when landing finished.
INGEST_MANIFEST_SQL = """
WITH p AS (
  SELECT run_id, source, dataset, page,
         bool_or(http_status = 200) AS ok,
         max(CASE WHEN http_status = 200 THEN requested_at END) AS fin
  FROM api_responses GROUP BY run_id, source, dataset, page)
SELECT run_id, source, dataset,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS pages_landed,
       CAST(count(*) FILTER (WHERE NOT coalesce(ok, false)) AS BIGINT) AS pages_missing,
       max(fin) AS finished_at,
       CASE WHEN max(fin) IS NULL THEN NULL
            ELSE CAST(max(fin) AT TIME ZONE 'UTC' AS DATE) > CAST(run_id AS DATE) END AS late
FROM p GROUP BY run_id, source, dataset
"""

# Per run and source: seconds from the start of the run day to the last landing and to the first failure.
SOURCE_LATENCY_SQL = """
SELECT run_id, source,
       max(CASE WHEN http_status = 200 THEN s END) AS last_landing_s,
       min(CASE WHEN http_status = 200 THEN NULL ELSE s END) AS first_failure_s
FROM (SELECT *, (epoch_us(requested_at) - epoch_us(CAST(run_id AS TIMESTAMP))) / 1e6 AS s FROM api_responses) t
GROUP BY run_id, source
"""

# Per run and source: attempts, errors, timeouts, retried and lost pages, duplicate landings.
SOURCE_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT response_id, run_id, source, dataset, page, http_status FROM api_responses),
pages AS (
  SELECT run_id, source, dataset, page, count(*) AS n, bool_or(http_status = 200) AS ok
  FROM d GROUP BY run_id, source, dataset, page),
raw AS (SELECT run_id, source, count(*) AS n_rows FROM api_responses GROUP BY run_id, source)
SELECT d.run_id, d.source,
       CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS timeouts,
       CAST((SELECT count(*) FROM pages p WHERE p.run_id = d.run_id AND p.source = d.source AND p.n > 1) AS BIGINT)
         AS retried_pages,
       CAST((SELECT count(*) FROM pages p WHERE p.run_id = d.run_id AND p.source = d.source
             AND NOT coalesce(p.ok, false)) AS BIGINT) AS lost_pages,
       CAST(max(raw.n_rows) - count(*) AS BIGINT) AS duplicate_rows
FROM d JOIN raw ON raw.run_id = d.run_id AND raw.source = d.source
GROUP BY d.run_id, d.source
"""


def page_outcomes(responses: DataFrame) -> DataFrame:
    """One row per page: attempts, success, final status, exhaustion, first and last request.

    A single keyed aggregation; the final status is the status of the
    largest (requested_at, response_id), taken with ``max_by``.
    """
    r = responses.select("response_id", *PAGE_KEY, "requested_at", "http_status")
    order = F.struct("requested_at", "response_id")
    g = r.groupBy(*PAGE_KEY).agg(
        F.count_distinct("response_id").alias("attempts"),
        F.coalesce(F.bool_or(F.col("http_status") == 200), F.lit(False)).alias("succeeded"),
        F.max_by(F.struct("http_status"), order).alias("_final"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"))
    return g.select(*PAGE_KEY, F.col("attempts").cast("bigint"), "succeeded",
                    F.col("_final.http_status").alias("final_status"),
                    (~F.col("succeeded") & (F.col("attempts") >= 3)).alias("exhausted"),
                    "first_requested_at", "last_requested_at")


def ingest_manifest(responses: DataFrame) -> DataFrame:
    """Per run, source and dataset: pages landed, pages missing, finish time and lateness."""
    ok = F.col("http_status") == 200
    pages = (responses.groupBy(*PAGE_KEY)
             .agg(F.coalesce(F.bool_or(ok), F.lit(False)).alias("ok"),
                  F.max(F.when(ok, F.col("requested_at"))).alias("fin")))
    g = pages.groupBy("run_id", "source", "dataset").agg(
        F.count_if("ok").cast("bigint").alias("pages_landed"),
        F.count_if(~F.col("ok")).cast("bigint").alias("pages_missing"),
        F.max("fin").alias("finished_at"))
    late = F.when(F.col("finished_at").isNotNull(),
                  F.col("finished_at") >= utc_midnight(F.date_add(F.to_date(F.col("run_id")), 1)))
    return g.withColumn("late", late)


def source_health(responses: DataFrame) -> DataFrame:
    """Per run and source: responses, errors, timeouts, retried and lost pages, duplicate rows.

    Exact copies are folded by a keyed aggregation on response_id first;
    page-level figures come from a second aggregation on the page key.
    """
    raw = responses.select("response_id", "run_id", "source", "dataset", "page", "http_status")
    per_resp = (raw.groupBy("run_id", "source", "dataset", "page", "response_id")
                .agg(F.count("*").alias("landings"), F.first("http_status", ignorenulls=False).alias("http_status")))
    per_page = per_resp.groupBy("run_id", "source", "dataset", "page").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("http_status").isNull() | (F.col("http_status") != 200)).alias("errors"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.coalesce(F.bool_or(F.col("http_status") == 200), F.lit(False)).alias("ok"),
        F.sum("landings").alias("landings"))
    g = per_page.groupBy("run_id", "source").agg(
        F.sum("responses").cast("bigint").alias("responses"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.sum("timeouts").cast("bigint").alias("timeouts"),
        F.count_if(F.col("responses") > 1).cast("bigint").alias("retried_pages"),
        F.count_if(~F.col("ok")).cast("bigint").alias("lost_pages"),
        (F.sum("landings") - F.sum("responses")).cast("bigint").alias("duplicate_rows"))
    return g


def source_latency(responses: DataFrame) -> DataFrame:
    """Seconds from 00:00 UTC of the run day to each source's last landing and to its first failed attempt.

    NULL if there is none.  Late fetches count, so values can exceed a day.
    """
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    seconds = (F.unix_micros(F.col("requested_at").cast("timestamp")) - F.unix_micros(utc_midnight(F.to_date("run_id")))) / 1_000_000
    return responses.groupBy("run_id", "source").agg(
        F.max(F.when(ok, seconds)).alias("last_landing_s"), F.min(F.when(~ok, seconds)).alias("first_failure_s"))
