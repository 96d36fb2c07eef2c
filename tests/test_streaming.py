"""Streaming jobs against plain-Python versions, and restart without loss or repeats."""

import shutil
import tempfile

import brute
import pytest

from tidewater.streaming import incremental as S


def same(df, rows):
    got = brute.norm_rows(tuple(r) for r in df.collect())
    want = brute.norm_rows(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows)
    got = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in got]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_row_counts(spark, request, which):
    d = request.getfixturevalue(which)
    same(S.stream_row_counts(spark, d), brute.stream_row_counts(d))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_check_missing(spark, request, which):
    d = request.getfixturevalue(which)
    same(S.stream_check_missing(spark, d), brute.stream_check_missing(d))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_incremental_bronze(spark, request, which):
    d = request.getfixturevalue(which)
    same(S.incremental_bronze(spark, d), brute.incremental_records(d))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_alerts(spark, request, which):
    d = request.getfixturevalue(which)
    got = S.stream_alerts(spark, d).select("run_id", "source", "summary_id", "recipients", "subject", "html_content")
    same(got, brute.stream_alerts(d))


def test_restart_neither_loses_nor_repeats(spark, small):
    out = tempfile.mkdtemp(prefix="tidewater-stream-")
    S.run_incremental_bronze(spark, small, out)
    first = spark.read.parquet(f"{out}/bronze").count()
    S.run_incremental_bronze(spark, small, out)
    assert spark.read.parquet(f"{out}/bronze").count() == first == len(brute.incremental_records(small))
    S.run_stream_row_counts(spark, small, out + "/counts")
    S.run_stream_row_counts(spark, small, out + "/counts")
    same(S.read_row_counts(spark, out + "/counts"), brute.stream_row_counts(small))


def test_an_alert_is_queued_once(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/run_summaries.parquet")
    out, tables = str(tmp_path / "out"), tmp_path / "tables"
    tables.mkdir()
    for _ in range(2):  # the same summaries arrive again under new ids
        rows = rows.withColumn("summary_id", rows.summary_id + 1_000_000)
        rows.write.mode("append").parquet(str(tables / "run_summaries.parquet"))
        S.run_stream_alerts(spark, str(tables), out)
        outbox = spark.read.parquet(f"{out}/outbox")
        assert outbox.count() == outbox.select("run_id", "source").distinct().count() == len(brute.stream_alerts(small)) > 0


def test_files_in_any_order_and_files_added_later(spark, small, tmp_path):
    """A table stored as a folder, newest responses first, whose oldest file arrives between two runs."""
    rows = spark.read.parquet(f"{small}/api_responses.parquet")
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("dataset_specs", "check_specs"):
        shutil.copy(f"{small}/{name}.parquet", tables)
    runs = [r[0] for r in rows.select("run_id").distinct().orderBy("run_id").collect()]
    old = rows.run_id < runs[len(runs) // 2]
    out = str(tmp_path / "out")
    for part in (rows.filter(~old), rows.filter(old)):
        part.coalesce(1).write.mode("append").parquet(str(tables / "api_responses.parquet"))
        schema = S.run_incremental_bronze(spark, str(tables), out)
        S.run_stream_row_counts(spark, str(tables), out + "/counts")
    same(S.read_incremental_bronze(spark, out, schema).select("run_id", "source", "dataset", "page", "pos", "record_id", "response_id"), brute.incremental_records(small))
    same(S.read_row_counts(spark, out + "/counts"), brute.stream_row_counts(small))
