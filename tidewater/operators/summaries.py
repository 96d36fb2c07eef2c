"""Stored model summaries: verdicts, reply quality, daily alert digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import TRIM_CHARS, alert_flag, verdict_flag
from tidewater.operators.report import current_summaries

# Verdict, loose alert and current flag per stored summary, over a view named run_summaries.
VERDICT_SQL = r"""
SELECT summary_id, run_id, source,
       CASE WHEN regexp_matches(summary, '(?:\A|\n)ISSUES_FOUND=(True|False)\s*\z')
            THEN regexp_extract(summary, '(?:\A|\n)ISSUES_FOUND=(True|False)\s*\z', 1) = 'True' END AS verdict,
       coalesce(contains(summary, 'ISSUES_FOUND=True'), false) AS alert,
       row_number() OVER (PARTITION BY run_id, source ORDER BY created_at DESC, summary_id DESC) = 1 AS current
FROM run_summaries
"""

# Per text model: how often its summaries are empty, cut off, without verdict, or loosely alerting.
MODEL_REPLY_QUALITY_SQL = r"""
WITH v AS (
  SELECT model, summary, finish_reason,
         CASE WHEN regexp_matches(summary, '(?:\A|\n)ISSUES_FOUND=(True|False)\s*\z')
              THEN regexp_extract(summary, '(?:\A|\n)ISSUES_FOUND=(True|False)\s*\z', 1) = 'True' END AS verdict,
         coalesce(contains(summary, 'ISSUES_FOUND=True'), false) AS alert
  FROM run_summaries)
SELECT model, CAST(count(*) AS BIGINT) AS summaries,
       CAST(count(*) FILTER (WHERE summary IS NULL OR trim(summary, ' ' || chr(9) || chr(13) || chr(10)) = '')
            AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE finish_reason = 'length') AS BIGINT) AS cut_off,
       CAST(count(*) FILTER (WHERE verdict IS NULL) AS BIGINT) AS no_verdict,
       CAST(count(*) FILTER (WHERE alert) AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE alert AND NOT coalesce(verdict, false)) AS BIGINT) AS loose_alerts
FROM v GROUP BY model
"""

# One line per run day: sources with a summary and the sorted list of alerting ones.
ALERT_DIGEST_SQL = """
WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, source ORDER BY created_at DESC, summary_id DESC) AS rn
  FROM run_summaries)
SELECT run_id, CAST(count(DISTINCT source) AS BIGINT) AS sources,
       coalesce(list_sort(list(source) FILTER (WHERE rn = 1 AND contains(summary, 'ISSUES_FOUND=True'))),
                []::VARCHAR[]) AS alerted,
       CAST(count(*) FILTER (WHERE rn = 1 AND contains(summary, 'ISSUES_FOUND=True')) AS BIGINT) AS n_alerted
FROM cur GROUP BY run_id
"""

# Outbox rows for current summaries that carry the issue tag (recipients: alerts@example.com).
SEND_ALERTS_SQL = """
WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, source ORDER BY created_at DESC, summary_id DESC) AS rn
  FROM run_summaries)
SELECT run_id, source, ['alerts@example.com'] AS recipients, 'Data Quality Issue Detected' AS subject,
       '<p>' || replace(replace(replace(summary, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</p>' AS html_content
FROM cur WHERE rn = 1 AND contains(summary, 'ISSUES_FOUND=True')
"""


def verdicts(summaries: DataFrame) -> DataFrame:
    from tidewater.operators.report import with_verdicts
    return with_verdicts(summaries).select("summary_id", "run_id", "source", "verdict", "alert", "current")


def model_reply_quality(summaries: DataFrame) -> DataFrame:
    s = F.col("summary")
    verdict = verdict_flag(s)
    alert = alert_flag(s)
    empty = s.isNull() | (F.btrim(s, F.lit(TRIM_CHARS)) == "")
    return summaries.groupBy("model").agg(
        F.count("*").cast("bigint").alias("summaries"),
        F.count_if(empty).cast("bigint").alias("empty"),
        F.count_if(F.col("finish_reason") == "length").cast("bigint").alias("cut_off"),
        F.count_if(verdict.isNull()).cast("bigint").alias("no_verdict"),
        F.count_if(alert).cast("bigint").alias("alerts"),
        F.count_if(alert & ~F.coalesce(verdict, F.lit(False))).cast("bigint").alias("loose_alerts"))


def alert_digest(summaries: DataFrame) -> DataFrame:
    """Per run day: sources with a summary and the sorted list of sources whose current one alerts."""
    cur = current_summaries(summaries).withColumn("_alert", alert_flag(F.col("summary")))
    g = cur.groupBy("run_id").agg(
        F.count("*").cast("bigint").alias("sources"),
        F.array_sort(F.collect_list(F.when(F.col("_alert"), F.col("source")))).alias("alerted"))
    return g.select("run_id", "sources", "alerted", F.size("alerted").cast("bigint").alias("n_alerted"))
