"""Editing JSON text, stops during a replacement, and documents of recorded attempts.  All documents are made up for the tests."""

import json
import shutil

import pytest

from tidewater.functions.json_text import edit_records, parts
from tidewater.plans.erase import erase_users, recorded_attempts
from tidewater.sources import rewrite
from tidewater.sources.landing import LANDING_SCHEMA
from tidewater.sources.rewrite import StoredTable, finish, replace_partitions
from tidewater.sources.sinks import partition_files, read_runs
from tidewater.specs import PRESETS

DOCUMENT = r'''{"a": [1, {"x": "]}, \"{"}], "users" : [ {"id":1, "n": 1.10} , null,{"id": 12345678901234567890123, "q": "a,\\"},[] ], "total": NaN, "e": {}}'''


def test_edited_documents_keep_the_spelling_of_all_else():
    assert parts("[]") == parts(" { } ") == [] and len(parts(DOCUMENT)) == 4
    assert edit_records(DOCUMENT, "users", {0, 3}) == \
        r'''{"a": [1, {"x": "]}, \"{"}],"users":[ null,{"id": 12345678901234567890123, "q": "a,\\"}], "total": NaN, "e": {}}'''
    cleared = json.loads(edit_records('{"carts":[{"id":1,"userId":3,"userId":3},{"id":2,"userId":3}]}', "carts", {0}, "userId"))
    assert cleared == {"carts": [{"id": 1, "userId": None}, {"id": 2, "userId": 3}]}
    assert edit_records('{"users":[{"id":3}],"users":[{"id":3}]}', "users", {0}) == '{"users":[]}'


def test_a_stopped_replacement_is_finished_without_loss(spark, tmp_path, monkeypatch):
    path, journal = str(tmp_path / "table"), str(tmp_path / "journal")
    rows = spark.createDataFrame([(i, f"r{i % 4}") for i in range(40)], "n int, run_id string")
    rows.write.partitionBy("run_id").parquet(path)
    table = StoredTable(path, ("run_id",))
    read = lambda: read_runs(spark, path, rows.schema)
    before = {k: v for k, v in partition_files(read(), ("run_id",)).items() if k in {("r0",), ("r1",), ("r2",)}}
    with monkeypatch.context() as m:
        m.setattr(rewrite, "finish", lambda *a: None)
        replace_partitions(read().filter("run_id in ('r0', 'r1') and n >= 10"), before, table, journal)
    assert read().count() == 40
    shutil.rmtree(tmp_path / "table" / "run_id=r0")  # as if stopped between removing the old files and moving the new ones
    spark.createDataFrame([(99,)], "n int").write.mode("overwrite").parquet(f"{path}/run_id=r1")  # written by another job since
    want = sorted([(n, "r0") for n in range(12, 40, 4)] + [(99, "r1")] + [(n, "r3") for n in range(3, 40, 4)])
    for _ in range(2):
        finish(spark, journal)
        assert sorted(tuple(r) for r in read().collect()) == want
    assert spark.read.parquet(f"{journal}/rows").isEmpty()


def test_a_table_without_partitions_survives_a_stop(spark, tmp_path, monkeypatch):
    path, journal = str(tmp_path / "table"), str(tmp_path / "journal")
    spark.range(9).coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path)
    with monkeypatch.context() as m:
        m.setattr(rewrite, "finish", lambda *a: None)
        replace_partitions(rows.filter("id > 2"), partition_files(rows, ()), StoredTable(path), journal)
    for file in (tmp_path / "table").glob("*part-*"):
        file.unlink()  # as if stopped between removing the old files and writing the new ones
    finish(spark, journal)
    assert spark.read.parquet(path).count() == 6


def test_replacing_partitions_reads_no_stored_row_again(spark, tmp_path, monkeypatch):
    """The listing tells which files are still in place, also under names that need escapes."""
    path = str(tmp_path / "a table")
    rows = spark.createDataFrame([(i, f"r {i % 3}:%") for i in range(30)], "n int, run_id string")
    rows.write.partitionBy("run_id").parquet(path)
    before = {k: v for k, v in partition_files(read_runs(spark, path, rows.schema), ("run_id",)).items() if k != ("r 2:%",)}

    def unwanted(*_):
        raise AssertionError("stored rows were read for the names of their files")
    monkeypatch.setattr(rewrite, "partition_files", unwanted)
    replace_partitions(read_runs(spark, path, rows.schema).filter("run_id = 'r 0:%' and n > 9"), before, StoredTable(path, ("run_id",)), str(tmp_path / "journal"))
    left = sorted(tuple(r) for r in read_runs(spark, path, rows.schema).collect())
    assert left == sorted([(n, "r 0:%") for n in range(12, 30, 3)] + [(n, "r 2:%") for n in range(2, 30, 3)])


@pytest.mark.parametrize("by, folder", [(("run_id",), "attempts/first"), ((), "repairs/0/first")])
def test_recorded_attempts_stay_without_the_users(spark, tmp_path, by, folder):
    bodies = ['{"users":[{"id":3,"email":"c@example.org"},{"id":4}]}', "<html>c@example.org</html>", None, '{"users":[{"id":"3"}]}']
    attempts = [("r", "s", "users", n, 1, b) for n, b in enumerate(bodies)] + [("r", "other", "users", 0, 1, bodies[0]), ("r", "s", "products", 0, 1, "<html>")]
    schema = "run_id string, source string, dataset string, page long, attempt int, body string"
    writer = spark.createDataFrame(attempts, schema).coalesce(1).write
    (writer.partitionBy(*by) if by else writer).parquet(str(tmp_path / folder))
    spark.createDataFrame([], schema).write.partitionBy("run_id").parquet(str(tmp_path / "attempts/further"))
    landing = [("s", 0, None, 2, bodies[0], None, "users", "r")]
    spark.createDataFrame(landing, LANDING_SCHEMA).write.partitionBy("dataset", "run_id").json(str(tmp_path / "landing"))
    users = spark.createDataFrame([("s", 3), ("s", 3), ("s", 9)], "source string, user_id long")
    done = erase_users(spark, users, list(PRESETS.values()), str(tmp_path / "landing"), str(tmp_path / "journal"),
                       recorded_attempts(spark, str(tmp_path)), {"users": [StoredTable(str(tmp_path / "never written"))]})
    assert [tuple(r) for r in done.collect()] == [("r", "s", "users", 1, 0, 1, 0)]
    left = spark.read.parquet(str(tmp_path / folder)).select("source", "dataset", "page", "body").collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [
        ("s", "users", 0, '{"users":[{"id":4}]}'), ("s", "users", 1, None), ("s", "users", 2, None), ("s", "users", 3, bodies[3]),
        ("other", "users", 0, bodies[0]), ("s", "products", 0, "<html>")]))
    assert spark.read.json(str(tmp_path / "landing")).select("records", "body").first() == (1, '{"users":[{"id":4}]}')


def test_documents_written_anew_stay_compressed(spark, tmp_path):
    body = json.dumps({"users": [{"id": i, "email": "made-up@example.org"} for i in range(500)]})
    landing = spark.createDataFrame([("s", 0, None, 500, body, None, "users", "r")], LANDING_SCHEMA)
    landing.write.partitionBy("dataset", "run_id").json(str(tmp_path / "landing"), compression="gzip")
    users = spark.createDataFrame([("s", 3)], "source string, user_id long")
    erase_users(spark, users, list(PRESETS.values()), str(tmp_path / "landing"), str(tmp_path / "journal"))
    assert spark.read.json(str(tmp_path / "landing")).select("records").first()[0] == 499
    assert sum(f.stat().st_size for f in (tmp_path / "landing").rglob("part-*")) < len(body) / 4
