"""Sinks, reruns, silver merges and verdict strings."""

import gzip
import json
import os
import tempfile

import brute
import pytest
from pyspark.sql import functions as F

from tidewater.functions.values import alert_flag, html_escape, verdict_flag
from tidewater.plans import jobs
from tidewater.plans.inputs import Inputs
from tidewater.sources import responses as R
from tidewater.sources.landing import landed_pages, read_landing, write_landing
from tidewater.sources.sinks import read_runs, replace_run, write_runs

# Verdict and alert per summary text: (text, alert, verdict).  The texts are made up for the test.
VERDICT_CASES = [
    ("ok\n\nISSUES_FOUND=False", False, False),
    ("bad\nISSUES_FOUND=True\n", True, True),
    ("Not ISSUES_FOUND=True.\nISSUES_FOUND=False", True, False),
    ("bad\n2. ISSUES_FOUND=True", True, None),
    ("bad\nissues_found=true", False, None),
    ("cut off", False, None),
    ("", False, None),
    (None, False, None),
    ("bad\r\nISSUES_FOUND=True\r\n", True, True),
    ("ISSUES_FOUND=True", True, True),
    ("x\nISSUES_FOUND: True", False, None),
    ("x\nISSUES_FOUND=True  \t", True, True),
]


def test_verdict_strings(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in VERDICT_CASES], "summary string")
    got = df.select(alert_flag(F.col("summary")).alias("a"), verdict_flag(F.col("summary")).alias("v")).collect()
    for (text, alert, verdict), row in zip(VERDICT_CASES, got):
        assert (row["a"], row["v"]) == (alert, verdict), text


def test_html_escape_order(spark):
    df = spark.createDataFrame([("a & <b> &amp;",)], "s string")
    assert df.select(html_escape(F.col("s"))).first()[0] == "a &amp; &lt;b&gt; &amp;amp;"


def _scratch():
    return tempfile.mkdtemp(prefix="tidewater-test-")


def test_json_sink_round_trip_keeps_nulls_nan_and_text(spark, odd):
    got = jobs.bronze_json_sink(spark, odd)
    want = brute.bronze(odd, "orders")
    assert brute.norm_rows(tuple(r) for r in got.collect()) == brute.norm_rows(want)
    assert got.columns == ["run_id", "source", "cart_id", "user_id", "cart_total", "cart_discounted_total",
                           "total_products", "total_quantity"]


def test_parquet_runs_rerun_and_empty_rerun(spark, small):
    inp = Inputs(spark, small)
    root = _scratch() + "/bronze"
    wide = inp.wide()
    jobs.write_bronze(wide, root)
    first = {tuple(r) for r in jobs.bronze_counts(spark, root, inp.specs).collect()}
    jobs.write_bronze(wide.filter(F.col("run_id") == "2026-10-02"), root)
    assert {tuple(r) for r in jobs.bronze_counts(spark, root, inp.specs).collect()} == first
    spec = inp.spec("users")
    jobs.empty_run(spark, root, spec, "2026-10-02")
    after = {tuple(r) for r in jobs.bronze_counts(spark, root, inp.specs).collect()}
    assert after == {r for r in first if not (r[0] == "2026-10-02" and r[2] == "users")}
    back = jobs.read_bronze(spark, root, spec)
    assert back.filter(F.col("run_id") == "2026-10-02").count() == 0
    assert back.columns == ["run_id", "source", "user_id", "first_name", "last_name", "email", "age"]


def test_landing_takes_a_fraction_of_its_text(spark, small, tmp_path):
    inp = Inputs(spark, small)
    pages = landed_pages(inp.chosen(), inp.specs)
    for _ in range(2):  # also when pages are replaced
        write_landing(pages, str(tmp_path), R.runs(inp.responses))
        size = sum(f.stat().st_size for f in tmp_path.rglob("part-*"))
        assert 0 < size < pages.agg(F.sum(F.length("body"))).first()[0] / 2


def test_landing_is_one_line_per_page_and_rebuilds_bronze(spark, odd):
    inp = Inputs(spark, odd)
    root = _scratch()
    write_landing(landed_pages(inp.chosen(), inp.specs), f"{root}/landing")
    lines = 0
    for dirpath, _, files in os.walk(f"{root}/landing"):
        for f in files:
            if f.endswith(".json.gz"):
                with gzip.open(os.path.join(dirpath, f), "rt", encoding="utf-8") as fh:
                    for line in fh:
                        doc = json.loads(line)
                        body = doc.get("body")
                        assert body is None or "\n" not in body or brute.parse(body) is None
                        lines += 1
    pages = read_landing(spark, f"{root}/landing")
    assert lines == pages.count() > 0
    chosen = {r["response_id"]: r["body"] for r in inp.chosen().collect()}
    for r in pages.collect():
        original = brute.parse(chosen[r["response_id"]])
        if original is None and chosen[r["response_id"]] is None:
            assert r["body"] is None
        elif original is None:
            assert r["body"] == chosen[r["response_id"]] and r["records"] is None
        else:
            assert json.dumps(brute.parse(r["body"]), sort_keys=True) == json.dumps(original, sort_keys=True)
    counts = jobs.rebuild_from_landing(spark, f"{root}/landing", f"{root}/bronze", inp.specs, ["2026-10-03"])
    want = {}
    for ds in ("orders", "products", "users"):
        for row in brute.bronze(odd, ds):
            if row[0] == "2026-10-03":
                want[(row[0], row[1], ds)] = want.get((row[0], row[1], ds), 0) + 1
    assert {(r[0], r[1], r[2]): r[3] for r in counts.collect()} == want


def test_write_runs_replaces_only_present_runs(spark):
    path = _scratch() + "/t"
    df = spark.createDataFrame([("r1", 1), ("r2", 2)], "run_id string, v int")
    write_runs(df, path)
    write_runs(spark.createDataFrame([("r2", 5)], "run_id string, v int"), path)
    replace_run(spark.createDataFrame([], "run_id string, v int"), path, "r1")
    back = read_runs(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.select("run_id", "v").collect()) == [("r2", 5)]


def test_missing_run_log_reads_empty(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from tidewater.sources.sinks import read_runs_or_empty
    schema = StructType([StructField("run_id", StringType()), StructField("orders_rows", LongType())])
    assert read_runs_or_empty(spark, _scratch() + "/never_written", schema).count() == 0


def test_text_documents_are_read_whole(spark):
    from tidewater.sources.sinks import read_text_documents
    root = _scratch()
    # made-up summary text for the test
    with open(f"{root}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("line one\nline two\n\nISSUES_FOUND=True")
    rows = read_text_documents(spark, root).collect()
    assert len(rows) == 1 and rows[0]["text"].endswith("ISSUES_FOUND=True")


def test_ingest_records_attempts_and_raises_on_lost_pages(spark):
    from tidewater.sources.http import PagesExhausted, ingest
    reqs = spark.createDataFrame([("2026-01-01", "shop-a", "orders", 0, "u0"), ("2026-01-01", "shop-a", "orders", 1, "u1")],
                                 "run_id string, source string, dataset string, page bigint, url string")

    def flaky(request, attempt, timeout):
        # made-up replies: page 0 succeeds on the second attempt, page 1 always times out
        if request["page"] == 0 and attempt == 2:
            return 200, '{"carts": [], "total": 0, "skip": 0, "limit": 30}'
        if request["page"] == 0:
            return 503, '{"message": "busy"}'
        raise TimeoutError("slow")

    path = _scratch() + "/attempts"
    with pytest.raises(PagesExhausted):
        ingest(reqs, path, transport=flaky, sleep=lambda s: None)
    got = spark.read.parquet(path).orderBy("page", "attempt").select("page", "attempt", "http_status", "error").collect()
    assert [tuple(r) for r in got] == [(0, 1, 503, "HTTP 503"), (0, 2, 200, None),
                                        (1, 1, None, "timeout after 10s"), (1, 2, None, "timeout after 10s"),
                                        (1, 3, None, "timeout after 10s")]


def test_daily_run_rerun_changes_nothing(spark, small):
    out = _scratch() + "/daily"
    first = sorted(tuple(r) for r in jobs.daily_quality_run(spark, small, out=out).collect())
    again = sorted(tuple(r) for r in jobs.daily_quality_run(spark, small, out=out).collect())
    assert first == again
    outbox = spark.read.parquet(f"{out}/outbox")
    assert outbox.count() == outbox.select("run_id", "source").distinct().count()
    assert outbox.count() == sum(1 for r in first if r[-1])


def test_summaries_from_a_model_callable(spark, small):
    from tidewater.operators.report import audit_prompts
    inp = Inputs(spark, small)
    log = spark.createDataFrame([("2026-10-01", "shop-a", "SUCCESS", 3, 0, 2)],
                                "run_id string, source string, status string, orders_rows bigint, "
                                "products_rows bigint, users_rows bigint")
    prompts = audit_prompts(log, [s.dataset for s in inp.specs])

    def complete(system, prompt, max_tokens):
        # a made-up model reply for the test
        if '"products_rows":0' in prompt.replace(" ", ""):
            return "  Products are empty.\nISSUES_FOUND=True  ", "stop"
        raise RuntimeError("unreachable model")

    got = jobs.summarize(prompts, complete, "stub").collect()
    assert [(r["model"], r["summary"], r["finish_reason"]) for r in got] == \
        [("stub", "Products are empty.\nISSUES_FOUND=True", "stop")]

    def failing(system, prompt, max_tokens):
        raise TimeoutError("model timed out")
    bad = jobs.summarize(prompts, failing, "stub").collect()
    assert bad[0]["summary"] is None and bad[0]["finish_reason"] == "error: TimeoutError"
