"""Proposed checks against plain Python."""

import math
from collections import Counter, defaultdict

import brute
import pytest

from tidewater.plans import quality


def smallest(values, share):
    """The smallest value that at least ``share`` percent of all do not exceed."""
    ordered = sorted(values)
    return next(v for i, v in enumerate(ordered) if 100 * sum(x <= v for x in ordered) >= share * len(ordered))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_proposals(spark, request, which, tmp_path):
    d, want = request.getfixturevalue(which), []
    specs = brute.specs(d)
    keys = {k for s in specs.values() for k in s["keys"]}
    for dataset, spec in specs.items():
        groups = defaultdict(list)
        for r in brute.bronze_dicts(d, dataset):
            groups[r["run_id"], r["source"]].append(r)

        def add(column, kind, low, high, failed, groups=groups, dataset=dataset):
            rates = [failed(rows) / len(rows) for rows in groups.values()]
            limit = smallest(rates, 95)
            want.append((dataset, column, kind, low, high, limit, len(groups), sum(r > limit for r in rates)))
        for _, column, dtype in spec["fields"] if groups else ():
            def missing(r, column=column, dtype=dtype):
                return brute.is_missing(r[column], dtype)
            add(column, "missing", None, None, lambda rows, missing=missing: sum(map(missing, rows)))
            values = [float(r[column]) for rows in groups.values() for r in rows if not missing(r)] if dtype != "string" and column not in keys else []
            if values:
                low, high = -smallest([-v for v in values], 99), smallest(values, 99)
                add(column, "range", low, high, lambda rows, c=column, m=missing, a=low, b=high: sum(not m(r) and not a <= r[c] <= b for r in rows))
        for column in spec["keys"] if groups else ():
            add(column, "unique", None, None, lambda rows, c=column: sum(n for v, n in Counter(r[c] for r in rows).items() if v is not None and n > 1))
    got = quality.suggest_checks(spark, d, f"{tmp_path}/specs").collect()
    assert brute.norm_rows(tuple(r) for r in got) == brute.norm_rows(want)
    declared = spark.read.parquet(f"{tmp_path}/specs")
    assert declared.count() == len(want) and set(declared.columns) == set(spark.read.parquet(f"{d}/check_specs.parquet").columns)
    assert all(not math.isnan(r["max_rate"]) for r in declared.collect())
