"""Reruns replace exactly the runs and sources they cover.  All rows are made up for the tests."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators.row_count import label_new_counts, label_row_counts
from tidewater.plans import fetch, jobs
from tidewater.sources import sinks
from tidewater.sources.sinks import read_runs, write_runs
from tidewater.specs import PRESETS

SCHEMA = "source string, v int, dataset string, run_id string"


def _scratch():
    return tempfile.mkdtemp(prefix="tidewater-test-")


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_only_covered_pairs_are_replaced(spark, fmt):
    path, by = f"{_scratch()}/t", ("dataset", "run_id")
    read = spark.createDataFrame([], SCHEMA).schema

    def write(rows, pairs):
        write_runs(spark.createDataFrame(rows, SCHEMA), path, fmt, by, covers=spark.createDataFrame(pairs, "run_id string, source string"))
        return sorted(tuple(r) for r in read_runs(spark, path, read, fmt).collect())

    first = [("a", 1, "orders", "r1"), ("b", 2, "orders", "r1"), ("a", 3, "us ers", "r1"), ("a", 4, "orders", "r2")]
    assert write(first, [("r1", "a"), ("r1", "b"), ("r2", "a")]) == sorted(first)
    # source a again: b and the other run stay, the users that are gone leave an empty partition
    assert write([("a", 9, "orders", "r1")], [("r1", "a")]) == [("a", 4, "orders", "r2"), ("a", 9, "orders", "r1"), ("b", 2, "orders", "r1")]
    assert write([], [("r1", "a"), ("r1", "b")]) == [("a", 4, "orders", "r2")]


def _tables(spark, small, condition):
    """The small tables with only some of the responses."""
    folder = _scratch()
    for name in os.listdir(small):
        if name != "api_responses.parquet":
            os.symlink(f"{small}/{name}", f"{folder}/{name}")
    spark.read.parquet(f"{small}/api_responses.parquet").filter(condition).write.parquet(f"{folder}/api_responses.parquet")
    return folder


def _files(root, run_id):
    return {os.path.join(d, f) for d, _, files in os.walk(root) if f"run_id={run_id}" in d for f in files}


def test_a_later_day_and_a_failure_leave_earlier_days_alone(spark, small, monkeypatch):
    days = [r[0] for r in spark.read.parquet(f"{small}/api_responses.parquet").select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    out = _scratch()
    first = jobs.daily_quality_run(spark, _tables(spark, small, F.col("run_id") == days[0]), out=out).collect()
    kept = _files(out, days[0])
    second_day = _tables(spark, small, F.col("run_id") == days[1])
    second = jobs.daily_quality_run(spark, second_day, out=out).collect()
    assert {r["run_id"] for r in first} == {days[0]} and {r["run_id"] for r in second} == {days[1]}
    assert kept and _files(out, days[0]) == kept

    def broken(*_):
        raise ValueError("no report")
    monkeypatch.setattr(jobs.RP, "report_lines", broken)
    with pytest.raises(ValueError):
        jobs.daily_quality_run(spark, second_day, out=out)
    log = spark.read.parquet(f"{out}/run_log").select(F.col("run_id").cast("string"), "status", "error").distinct().collect()
    assert {tuple(r) for r in log} == {(days[0], "SUCCESS", None), (days[1], "FAILED", "report: no report")}


def test_baseline_of_a_new_run_is_that_of_all_runs_at_once(spark, monkeypatch):
    monkeypatch.setattr(jobs, "LOOKBACK", 3)
    # Made-up counts: feed b is missing on most days, c is new on the last day.
    days = {f"2026-01-{i:02d}": {"a": 10 * i, **({"b": 100 + i} if i in (1, 2, 4, 5, 9, 11) else {}), **({"c": 1} if i == 12 else {})} for i in range(1, 13)}
    schema, out = "run_id string, source string, dataset string, row_count long", f"{_scratch()}/history"
    every = spark.createDataFrame([(run, s, "users", n) for run, counts in days.items() for s, n in counts.items()], schema)
    stored = every.select("run_id", "source", "dataset", F.lit("row_count").alias("check_name"), F.col("row_count").alias("total_rows"))
    spec = [PRESETS["users"]]
    want = {tuple(r) for r in label_row_counts(every, spec, lookback=3).collect()}
    got = set()
    write_runs(stored.filter("run_id < '2026-01-10'"), out)
    for run in sorted(days)[9:] + ["2026-01-05"]:  # the last days one by one, then an earlier one again
        new = every.filter(F.col("run_id") == run)
        earlier = jobs.preceding_counts(spark, out, stored.schema, new.select("run_id", "source"), ["users"])
        got |= {tuple(r) for r in label_new_counts(new, earlier, spec, lookback=3).collect()}
        write_runs(stored.filter(F.col("run_id") == run), out)
    assert got == {r for r in want if r[0] > "2026-01-09" or r[0] == "2026-01-05"}


def test_sinks_empty_a_run_that_has_no_rows_any_more(spark, small):
    first = _scratch()
    full = {r["run_id"] for r in jobs.bronze_json_sink(spark, small, out=f"{first}/json").select("run_id").distinct().collect()}
    jobs.bronze_parquet_sink(spark, small, out=f"{first}/parquet")
    run = min(full)
    # The same run again, but every request failed.
    empty = _scratch()
    for name in os.listdir(small):
        if name != "api_responses.parquet":
            os.symlink(f"{small}/{name}", f"{empty}/{name}")
    (spark.read.parquet(f"{small}/api_responses.parquet").filter(F.col("run_id") == run).withColumn("http_status", F.lit(500))
     .write.parquet(f"{empty}/api_responses.parquet"))
    assert jobs.bronze_json_sink(spark, empty, out=f"{first}/json").count() == 0
    assert jobs.bronze_parquet_sink(spark, empty, out=f"{first}/parquet").count() == 0
    schema = jobs.bronze_schema(PRESETS["orders"])
    assert {r["run_id"] for r in read_runs(spark, f"{first}/json", schema, "json").select("run_id").distinct().collect()} == full - {run}
    assert run not in {r["run_id"] for r in jobs.bronze_counts(spark, f"{first}/parquet", list(PRESETS.values())).collect()}


def test_needed_pages(spark):
    feeds = [("r", "a", "users", 61), ("r", "b", "users", 0), ("r", "c", "users", 30 * 250_000), ("r", "d", "users", 900_000_000_000)]
    pages = fetch.needed_pages(spark.createDataFrame(feeds, "run_id string, source string, dataset string, expected long"))
    got = {r["source"]: (r["n"], r["ids"], r["last"]) for r in pages.filter("source != 'd'").groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("page").alias("ids"), F.max("page").alias("last")).collect()}
    assert got == {"a": (3, 3, 2), "c": (250_000, 250_000, 249_999)}
    assert len(pages.filter("source = 'd'").limit(20_000).collect()) == 20_000


def test_runs_are_sent_to_the_documents(spark, small):
    """The list of runs is small however large the table is that it comes from, so documents aren't dealt out to join it."""
    from tidewater.plans.inputs import Inputs
    from tidewater.sources.sinks import covered_rows
    inp, key = Inputs(spark, small), "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, "8k")
    try:
        documents = covered_rows(inp.responses, inp.runs)
        plan = documents._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, usual)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert documents.count() == inp.responses.count()


def test_a_rerun_takes_the_names_of_stored_files_from_their_listing(spark, monkeypatch):
    """No stored row is read for them; runs may have names that need escapes."""
    path, pairs = f"{_scratch()}/a table", "run_id string, source string"
    first = [("a", 1, "orders", "r 1:%"), ("b", 2, "orders", "r 1:%"), ("a", 3, "users", "r 1:%"), ("a", 4, "orders", "r2"), ("a", 5, "orders", None)]
    write_runs(spark.createDataFrame(first, SCHEMA), path, partition_by=("dataset", "run_id"))

    def unwanted(*_):
        raise AssertionError("stored rows were read for the names of their files")
    monkeypatch.setattr(sinks, "partition_files", unwanted)
    for _ in range(2):  # the second time, the users' partition is empty already
        write_runs(spark.createDataFrame([("a", 9, "orders", "r 1:%")], SCHEMA), path, partition_by=("dataset", "run_id"),
                   covers=spark.createDataFrame([("r 1:%", "a"), (None, "a")], pairs))
        left = read_runs(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()
        assert sorted((r["source"], r["v"], r["dataset"], r["run_id"]) for r in left if r["run_id"]) == [("a", 4, "orders", "r2"), ("a", 9, "orders", "r 1:%"), ("b", 2, "orders", "r 1:%")]
        assert [r["v"] for r in left if r["run_id"] is None] == [5]


def test_bronze_is_written_where_its_pages_are_read(spark, small, monkeypatch):
    """The landing has the same partitions, so a first load deals no record out again and gives no more files than there."""
    from tidewater.plans.inputs import Inputs
    from tidewater.sources.landing import landed_pages, write_landing
    inp, out, hints = Inputs(spark, small), _scratch(), []
    write_landing(landed_pages(inp.chosen(), inp.specs), f"{out}/landing", inp.runs)
    frame = type(spark.range(1))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, *a: hints.append(a) or hint(self, *a))

    def files(table):
        return Counter(folder.split(f"/{table}/")[1] for folder, _, names in os.walk(f"{out.removeprefix('file:')}/{table}") for n in names if n.startswith("part-"))
    jobs.rebuild_runs(spark, out, inp.runs, inp.specs, inp.checks)
    assert not hints and files("bronze") and all(n <= files("landing")[folder] for folder, n in files("bronze").items())
    rows = jobs.bronze_counts(spark, f"{out}/bronze", inp.specs).collect()
    jobs.rebuild_runs(spark, out, inp.runs, inp.specs, inp.checks)
    assert hints and sorted(jobs.bronze_counts(spark, f"{out}/bronze", inp.specs).collect()) == sorted(rows)
