"""Jobs over stored model summaries: verdicts, reply quality, alerts, disagreements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import report as RP
from tidewater.operators import summaries as S
from tidewater.plans.inputs import Inputs
from tidewater.plans.quality import report_of

# Default outbox recipients for alert messages.
DEFAULT_RECIPIENTS = ["alerts@example.com"]


def verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict from each summary's last line, the loose substring alert, and which is current."""
    return S.verdicts(Inputs(spark, tables_dir).table("run_summaries"))


def model_reply_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text model: empty, cut-off, verdict-less and loosely alerting summaries."""
    return S.model_reply_quality(Inputs(spark, tables_dir).table("run_summaries"))


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run day listing the sources whose current summary alerts."""
    return S.alert_digest(Inputs(spark, tables_dir).table("run_summaries"))


def alerts_to_send(spark: SparkSession, tables_dir: str, recipients=None) -> DataFrame:
    """Outbox rows for current summaries that contain the issue tag."""
    cur = RP.current_summaries(Inputs(spark, tables_dir).table("run_summaries"))
    return RP.alert_messages(cur, list(recipients or DEFAULT_RECIPIENTS))


def verdict_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose current summary is missing, has no verdict, or disagrees with the computed report."""
    inp = Inputs(spark, tables_dir)
    report = report_of(inp).select("run_id", "source", F.col("issues_found").alias("computed"))
    cur = (RP.with_verdicts(inp.table("run_summaries")).filter("current")
           .select("run_id", "source", "verdict", "alert", F.lit(True).alias("_has")))
    both = report.join(cur, ["run_id", "source"], "full_outer")
    kind = (F.when(F.col("_has").isNull(), "missing_summary")
            .when(F.col("verdict").isNull(), "no_verdict")
            .when(~F.col("verdict").eqNullSafe(F.col("computed")) | (F.col("alert") != F.col("verdict")), "disagree"))
    return (both.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("run_id", "source", "computed", "verdict", "alert", "kind"))
