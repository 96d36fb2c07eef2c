"""Periodic runs against brute force over all periods."""

import hashlib
import random

import numpy as np
import pytest

from tidewater.llm import periods


def expected(words):
    """All runs as (start, length, period), by start and period."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(seed, n=120, longest=500):
    rng = random.Random(seed)
    for _ in range(n):
        words = [rng.choice("abcdefgh") if rng.random() < 0.3 else f"w{rng.randrange(40)}" for _ in range(rng.randint(0, longest // 4))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("ab") if rng.random() < 0.5 else f"w{rng.randrange(60)}" for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 16, 31, 60]))]
            if rng.random() < 0.3:  # a unit that is periodic in itself but for its end
                unit = unit[:2] * 12 + ["x"]
            size = rng.randint(2 * len(unit), 7 * len(unit))
            words[(at := rng.randint(0, len(words))):at] = (unit * 8)[:size]
        yield words


@pytest.mark.parametrize("seed", range(12))
def test_runs_match_brute_force(seed):
    made = list(texts(seed))
    numbers = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for t in made for w in t], np.int64)
    ends = np.cumsum([len(t) for t in made])
    got = [tuple(r) for r in periods.runs(words, ends).tolist()]
    want = [(s + begin, s + begin + n, p) for begin, t in zip(np.r_[0, ends], made, strict=False) for s, n, p in expected(t)]
    assert got == want


def test_report_of_every_text(spark):
    made = [None, "", " \n", "a", "a " * 5, "a " * 6, "a\tb\n" * 4, "b " * 7 + "a b c " * 5, *[" ".join(t) for t in texts(99, 60)], "x y z\x0b" * 30_000]
    table = spark.createDataFrame([(i, t, "r", 5) for i, t in enumerate(made)], "doc_id long, text string, runs string, id int")
    out = periods.run_report(periods.periodic_runs(table)).orderBy("doc_id").collect()
    for text, row in zip(made, out, strict=True):
        words = (text or "").split()
        runs = expected(words) if len(words) < 1000 else [(0, len(words), 3)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert tuple(row)[1:5] == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()
    assert periods.periodic_runs(table.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "a " * 6), (None, "a " * 6), (1, "b")], "doc_id long, text string")
    assert sorted(len(r["runs"]) for r in periods.periodic_runs(twice).collect()) == [0, 1, 1]
