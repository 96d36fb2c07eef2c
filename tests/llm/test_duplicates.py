"""Duplicate operators against brute force, with null, empty, repeated and odd rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, id int, hash string, node string"  # the extra columns clash with names that operators use


def table(spark, texts, first=0):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts, first)], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(sets)):
            for j in range(i):
                if sets[i] and root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def edited_copies(rng, n):
    words = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(words) for _ in range(length)] for length in (6, 12, 40, 150)]
    for _ in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, max(len(text) // 25, 1))):
            text[rng.randrange(len(text))] = rng.choice(words)
        yield " ".join(text)


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)  # so that bands here take several blocks
    texts = [None, "", "  \n", "one two", "One  TWO", "É one two", "a b c d e", "a b c d e", *edited_copies(random.Random(5), 220)]
    out = near_dedup.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in out] == components(texts)
    assert [r["n_shingles"] for r in out] == [len(shingles(t)) for t in texts]
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in out)


def test_near_duplicates_of_an_empty_table_and_of_rows_without_an_id(spark):
    assert near_dedup.near_duplicates(table(spark, []).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert near_dedup.near_duplicates(rows).filter("kept").count() == 3


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)])  # the second clashes often
def test_exact_duplicates_match_brute_force(spark, content_hash):
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "A b", " a b", *[f"t {i % 7}" for i in range(40)], "x" * 200_000, "x" * 200_000]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    out = exact_dedup.exact_duplicates(table(spark, texts), content_hash=content_hash).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(i, normal.index(t), normal.count(t), normal.index(t) == i, hashlib.sha256(t.encode()).hexdigest())
                                       for i, t in enumerate(normal)]
    assert exact_dedup.exact_duplicates(table(spark, []).limit(0)).count() == 0
    assert exact_dedup.without_exact_duplicates(table(spark, texts)).columns == ["doc_id", "text", "id", "hash", "node"]


def test_rows_that_share_an_id_are_dropped_one_by_one(spark):
    unique = "unique text here with several words of its own"
    rows = [(1, "a b c d e f"), (5, "a b c d e f"), (5, unique), (None, "a b c d e f"), (None, "no other has this"), (None, "no other has this")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    want = [(1, "a b c d e f"), (5, unique), (None, "no other has this")]
    for keep in (exact_dedup.without_exact_duplicates, near_dedup.without_near_duplicates):
        out = keep(docs)
        assert out.columns == docs.columns and sorted(map(str, (tuple(r)[:2] for r in out.collect()))) == sorted(map(str, want))
    item = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    left = decontaminate.without_contaminated(docs, item).collect()
    assert sorted(str(tuple(r)[:2]) for r in left) == sorted(map(str, [rows[2], rows[4], rows[5]]))
