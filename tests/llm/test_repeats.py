"""Repeated passages against brute force over every stretch of 100 bytes."""

import hashlib
import random

import pytest

from tidewater.llm import repeats


def expected(texts):
    """Removed runs and digest per text; texts come in document order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            stretch = data[i:i + 100]
            if stretch in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(stretch)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()))
    return out


def texts(seed):
    rng = random.Random(seed)
    words = [f"w{rng.randrange(10 ** rng.randint(1, 6))}é" for _ in range(3000)]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 80))) for _ in range(12)]
    made = [None, "", "short", "x" * 99, "x" * 100, "x" * 101, "ab" * 300, passages[0][:100], passages[0][:100]]
    for _ in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            cut = sorted(rng.sample(range(len(p)), 2))
            parts += [rng.choice([p, p[cut[0]:cut[1]]]), " ".join(rng.choices(words, k=rng.randint(0, 20)))]
        made.append(rng.choice(["", " "]).join(parts))
    return made + made[40:60] + ["common line that everybody has in the text, of ninety bytes or so but never more than that " + str(i) * 9 for i in range(60)]


@pytest.fixture
def small_batches(spark):
    """Workers get few rows at a time, so that groups of equal entries are cut in many places."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_removed_passages_match_brute_force(spark, batches):
    made = texts(batches)
    table = spark.createDataFrame([(3 * i - 50, t, "x", 1) for i, t in enumerate(made)], "doc_id long, text string, core string, doc int").repartition(5)
    out = repeats.repeated_passages(table, batches=batches).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in out] == expected(made)


def test_groups_cut_anywhere_give_the_same_result(spark, small_batches):
    test_removed_passages_match_brute_force(spark, 3)


def test_long_texts_in_blocks(monkeypatch):
    import numpy as np
    import pyarrow as pa
    monkeypatch.setattr(repeats, "BLOCK", 300)
    made = [t or "" for t in texts(3)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(made))), pa.array(made)], names=["doc", "text"])
    covered = {i: np.zeros(max(len(t.encode()) - 99, 0), int) for i, t in enumerate(made)}
    for entries in repeats._entries([batch]):
        for doc, place in zip(entries.column("doc").to_pylist(), entries.column("place").to_pylist(), strict=True):
            covered[doc][place >> 14:(place >> 14) + (place & 127) + 1] += 1
    assert all((c == 1).all() for c in covered.values())


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    long = "one passage of a text that is long enough to be found when it comes again, with over a hundred bytes in all"
    rows = [(None, long), (7, long), (7, long), (7, "other"), (8, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    out = repeats.repeated_passages(table).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in out) == [(0, 0), (7, 0), (7, len(long)), (7, len(long)), (8, 0)]
    assert repeats.repeated_passages(table.limit(0)).count() == 0


def test_cut_texts_keep_their_columns(spark):
    long = "é" * 30 + " a passage that two documents share and that is longer than a hundred bytes, so it goes from the second"
    table = spark.createDataFrame([(1, long, "a"), (2, f"before {long} after", None), (3, None, "c")], "doc_id long, text string, extra string")
    out = repeats.without_repeated_passages(table).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(1, long, "a"), (2, "before  after", None), (3, None, "c")]
