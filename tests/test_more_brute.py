"""More queries against plain-Python versions of their rules."""

import json

import brute
import pytest
from pyspark.sql import functions as F

from tidewater.plans import bronze, fetch, jobs, quality
from tidewater.plans import history as history_jobs
from tidewater.plans import summaries as summary_jobs

WHICH = ["small", "odd"]


def rows_of(df):
    return [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()]


def same(df, want):
    got = brute.norm_rows(rows_of(df))
    want = brute.norm_rows([tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in want])
    assert got == want


@pytest.mark.parametrize("which", WHICH)
def test_corrupt_records(spark, request, which):
    d = request.getfixturevalue(which)
    same(jobs.corrupt_records(spark, d), brute.corrupt(d))


@pytest.mark.parametrize("which", WHICH)
def test_paging_gaps(spark, request, which):
    d = request.getfixturevalue(which)
    same(fetch.paging_gaps(spark, d), brute.gaps(d))


@pytest.mark.parametrize("which", WHICH)
def test_failure_examples(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.failure_examples(spark, d), brute.failure_examples(d))


@pytest.mark.parametrize("which", WHICH)
def test_flatten_by_spec_matches_bronze(spark, request, which):
    d = request.getfixturevalue(which)
    got = bronze.flatten_by_spec(spark, d)
    n_fields = {ds: len(s["fields"]) for ds, s in brute.specs(d).items()}
    want = sum(len(brute.bronze(d, ds)) * n for ds, n in n_fields.items())
    assert got.count() == want
    assert got.filter(F.col("is_null") != (F.col("num_value").isNull() & F.col("str_value").isNull())).count() == 0


@pytest.mark.parametrize("which", WHICH)
def test_report_counts_and_verdict_line(spark, request, which):
    d = request.getfixturevalue(which)
    suite = brute.suite(d)
    counts = brute.row_count_labels(d)
    failed = {}
    for r in suite:
        if not r[9]:
            failed[(r[0], r[1])] = failed.get((r[0], r[1]), 0) + 1
    for r in counts:
        if not r[7]:
            failed[(r[0], r[1])] = failed.get((r[0], r[1]), 0) + 1
    rep = {(r["run_id"], r["source"]): r for r in quality.quality_report(spark, d).collect()}
    assert set(rep) == set(brute.runs(d))
    for k, r in rep.items():
        assert r["n_failed"] == failed.get(k, 0)
        assert r["issues_found"] == (failed.get(k, 0) > 0)
        assert r["summary"].split("\n")[-1] == ("ISSUES_FOUND=True" if r["issues_found"] else "ISSUES_FOUND=False")
        assert len(r["summary"].split("\n")) >= 2


@pytest.mark.parametrize("which", WHICH)
def test_daily_run_and_raw_to_bronze_logs(spark, request, which):
    d = request.getfixturevalue(which)
    n = {}
    for ds in ("orders", "products", "users"):
        for r in brute.bronze(d, ds):
            n[(r[0], r[1], ds)] = n.get((r[0], r[1], ds), 0) + 1
    rep = {(r["run_id"], r["source"]): r for r in quality.quality_report(spark, d).collect()}
    for r in jobs.daily_quality_run(spark, d).collect():
        k = (r["run_id"], r["source"])
        assert [r["orders_rows"], r["products_rows"], r["users_rows"]] == \
            [n.get((*k, ds), 0) for ds in ("orders", "products", "users")]
        assert r["failed_checks"] == rep[k]["n_failed"] and r["issues_found"] == rep[k]["issues_found"]
    log = jobs.raw_to_bronze(spark, d).collect()
    assert len(log) == len(brute.runs(d))
    for r in log:
        k = (r["run_id"], r["source"])
        assert r["status"] == "SUCCESS"
        assert [r["orders_rows"], r["products_rows"], r["users_rows"]] == \
            [n.get((*k, ds), 0) for ds in ("orders", "products", "users")]


@pytest.mark.parametrize("which", WHICH)
def test_sink_counts(spark, request, which):
    d = request.getfixturevalue(which)
    n = {}
    for ds in ("orders", "products", "users"):
        for r in brute.bronze(d, ds):
            n[(ds, r[0], r[1])] = n.get((ds, r[0], r[1]), 0) + 1
    assert {(r[0], r[1], r[2]): r[3] for r in jobs.bronze_parquet_sink(spark, d).collect()} == n
    assert {(r[2], r[0], r[1]): r[3] for r in jobs.rebuild_bronze(spark, d).collect()} == n


@pytest.mark.parametrize("which", WHICH)
def test_audit_prompt_carries_the_run_log(spark, request, which):
    d = request.getfixturevalue(which)
    log = {(r["run_id"], r["source"]): r for r in jobs.raw_to_bronze(spark, d).collect()}
    for r in jobs.audit_prompt(spark, d).collect():
        text = r["prompt"]
        start, end = text.index("{"), text.rindex("}")
        assert text.count("{") == 1 and text.count("}") == 1
        obj = json.loads(text[start:end + 1])
        want = log[(r["run_id"], r["source"])]
        assert obj == {"status": want["status"], "orders_rows": want["orders_rows"],
                       "products_rows": want["products_rows"], "users_rows": want["users_rows"]}
        assert "ISSUES_FOUND=True" in text and "ISSUES_FOUND=False" in text


@pytest.mark.parametrize("which", WHICH)
def test_verdict_mismatch_kinds(spark, request, which):
    d = request.getfixturevalue(which)
    comp = {(r["run_id"], r["source"]): r["issues_found"] for r in quality.quality_report(spark, d).collect()}
    cur = {(r["run_id"], r["source"]): r for r in summary_jobs.verdict(spark, d).collect() if r["current"]}
    want = {}
    for k in set(comp) | set(cur):
        c = comp.get(k)
        if k not in cur:
            want[k] = "missing_summary"
        elif cur[k]["verdict"] is None:
            want[k] = "no_verdict"
        elif cur[k]["verdict"] != c or cur[k]["alert"] != cur[k]["verdict"]:
            want[k] = "disagree"
    got = {(r["run_id"], r["source"]): r["kind"] for r in summary_jobs.verdict_mismatch(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("which", WHICH)
def test_row_count_labels_with_history_extends_baseline(spark, request, which):
    d = request.getfixturevalue(which)
    same(history_jobs.row_count_labels_with_history(spark, d), brute.row_count_labels_with_history(d))


@pytest.mark.parametrize("which", WHICH)
def test_schema_drift(spark, request, which):
    d = request.getfixturevalue(which)
    same(bronze.schema_drift(spark, d), brute.schema_drift(d))


@pytest.mark.parametrize("which", WHICH)
def test_quality_trends_all(spark, request, which):
    d = request.getfixturevalue(which)
    same(history_jobs.quality_trends_all(spark, d), brute.trends_all(d))
