"""The manifest against a tree built row by row."""

import hashlib

import pytest
from pyspark import cloudpickle

from tidewater.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The root, and each node's list of (own place, run) up to it."""
    paths, level = [[] for _ in nodes], list(nodes)
    places = list(range(len(nodes)))
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for path, i in zip(paths, range(len(nodes)), strict=True):
            path.append((places[i] % 8, runs[places[i] // 8]))
            places[i] //= 8
        level = [digest(*run) for run in runs]
    return level[0], paths


def expected(rows, now):
    """Per id: leaf, subroot, root, proof, folded root."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf_of(r) for r in groups[g]]) for g in ordered}
    root, tops = tree([trees[g][0] for g in ordered])
    out = {}
    for g, top in zip(ordered, tops, strict=True):
        for row, path in zip(groups[g], trees[g][1], strict=True):
            proof, node = [], leaf_of(now[row[0]])
            for slot, run in [*path, *top]:
                proof += run[:slot] + run[slot + 1:]
                node = digest(*run[:slot], node, *run[slot + 1:])
            out[row[0]] = (leaf_of(row), trees[g][0], root, digest(*proof), node, node == root)
    return out


@pytest.mark.parametrize(("levels", "counts"), [(4, {"en": 70, None: 1, "": 9, "dé": 8}), (1, {"en": 600, None: 65, "": 1, "fr": 8, **{f"l{i}": 1 for i in range(9)}}), (2, {"en": 64})])
def test_rows_are_proved_and_changes_found(spark, monkeypatch, levels, counts):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** levels)
    cloudpickle.register_pickle_by_value(merkle)  # so that the workers see the changed sizes
    try:
        rows = [(1000 - 7 * i, "s" if i % 3 else None, lang, i if i % 4 else None, f"Text É {i}" if i % 5 else None, "x", 1)
                for i, lang in enumerate([g for g, n in counts.items() for _ in range(n)])]
        now = {r[0]: (*r[:4], r[4] and r[4].lower(), *r[5:]) if r[0] % 3 == 0 else r for r in rows}
        out = merkle.manifest_check(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(list(now.values()), SCHEMA)).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(merkle)
    assert {r["doc_id"]: tuple(r)[1:] for r in out} == expected(rows, now)


def test_missing_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, None, "a", "a"), (3, "g", "b", "c"), (3, "g", "b", None), (3, "g", "b", "b")], "id long, grp string, leaf string, present string")
    out = merkle.checked_rows(rows).collect()
    assert sorted((r["id"] or 0, r["leaf"], r["verified"], r["folded_root"] is None) for r in out) == [(0, "a", True, False), (3, "b", False, False), (3, "b", False, True), (3, "b", True, False)]
    assert merkle.checked_rows(rows.limit(0)).count() == 0
    assert merkle.manifest_check(*[spark.createDataFrame([], SCHEMA)] * 2).count() == 0
