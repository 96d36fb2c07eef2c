"""Queries that SQL can state exactly, compared with their SQL run in DuckDB."""

import oracle
import pytest

from tidewater.operators import fetch_log, history, summaries
from tidewater.plans import fetch
from tidewater.plans import history as history_jobs
from tidewater.plans import summaries as summary_jobs
from tidewater.plans.summaries import alerts_to_send

CASES = [
    (fetch.fetch_outcomes, fetch_log.FETCH_OUTCOMES_SQL),
    (fetch.ingest_manifest, fetch_log.INGEST_MANIFEST_SQL),
    (fetch.source_health, fetch_log.SOURCE_HEALTH_SQL),
    (fetch.source_latency, fetch_log.SOURCE_LATENCY_SQL),
    (history_jobs.quality_history, history.QUALITY_HISTORY_SQL),
    (history_jobs.history_verdicts, history.HISTORY_VERDICTS_SQL),
    (history_jobs.check_result_churn, history.CHECK_RESULT_CHURN_SQL),
    (history_jobs.quality_trends, history.QUALITY_TRENDS_SQL),
    (history_jobs.quality_scorecard, history.QUALITY_SCORECARD_SQL),
    (history_jobs.top_failing_checks, history.TOP_FAILING_CHECKS_SQL),
    (history_jobs.missing_runs, history.MISSING_RUNS_SQL),
    (history_jobs.daily_quality_overview, history.DAILY_QUALITY_OVERVIEW_SQL),
    (summary_jobs.verdict, summaries.VERDICT_SQL),
    (summary_jobs.model_reply_quality, summaries.MODEL_REPLY_QUALITY_SQL),
    (summary_jobs.alert_digest, summaries.ALERT_DIGEST_SQL),
    (alerts_to_send, summaries.SEND_ALERTS_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, which, fn, sql):
    tables_dir = request.getfixturevalue(which)
    cols, got = oracle.rows_of(fn(spark, tables_dir))
    want_cols, want = oracle.run_sql(tables_dir, sql)
    assert cols == want_cols
    assert len(got) == len(want)
    assert oracle.same_rows(got, want)
