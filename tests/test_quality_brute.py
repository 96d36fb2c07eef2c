"""Parsing-based queries against plain-Python versions of their rules, on small and odd tables."""

import brute
import pytest

from tidewater.plans import bronze, quality

WHICH = ["small", "odd"]


def same(df, rows):
    got = brute.norm_rows(tuple(r) for r in df.collect())
    want = brute.norm_rows(rows)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", WHICH)
def test_expectation_suite(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.expectation_suite(spark, d), brute.suite(d))


@pytest.mark.parametrize("which", WHICH)
@pytest.mark.parametrize("kind", ["missing", "range", "format", "in_set"])
def test_single_kind_checks_include_disabled(spark, request, which, kind):
    d = request.getfixturevalue(which)
    fn = {"missing": quality.check_missing, "range": quality.check_range, "format": quality.check_format,
          "in_set": quality.check_in_set}[kind]
    same(fn(spark, d), brute.suite(d, kinds=[kind], enabled_only=False))


@pytest.mark.parametrize("which", WHICH)
def test_row_count_labels(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.check_row_count(spark, d), brute.row_count_labels(d))


@pytest.mark.parametrize("which", WHICH)
def test_null_rates(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.null_rates(spark, d), brute.null_rates(d))


@pytest.mark.parametrize("which", WHICH)
def test_column_profile(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.column_profile(spark, d), brute.column_profile(d))


@pytest.mark.parametrize("which", WHICH)
def test_duplicate_records(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.duplicate_records(spark, d), brute.duplicate_records(d))


@pytest.mark.parametrize("which", WHICH)
def test_top_values(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.top_values(spark, d), brute.top_values(d))


@pytest.mark.parametrize("which", WHICH)
def test_json_scan_envelopes(spark, request, which):
    d = request.getfixturevalue(which)
    same(bronze.json_scan_envelopes(spark, d), brute.envelopes(d))


@pytest.mark.parametrize("which", WHICH)
def test_check_completeness(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.check_completeness(spark, d), brute.completeness(d))


@pytest.mark.parametrize("which", WHICH)
def test_check_references(spark, request, which):
    d = request.getfixturevalue(which)
    same(quality.check_references(spark, d), brute.references(d))


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_approx_distinct_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {}
    for r in brute.column_profile(d):
        key = (r[2], r[3])
        exact.setdefault(key, set())
    values = {}
    for ds, spec in brute.specs(d).items():
        for row in brute.bronze_dicts(d, ds):
            for _, c, _ in spec["fields"]:
                v = row[c]
                if v is not None:
                    values.setdefault((ds, c), set()).add(brute._key(v))
    for r in quality.approx_distinct_values(spark, d).collect():
        n = len(values.get((r["dataset"], r["column_name"]), ()))
        assert abs(r["approx_distinct"] - n) <= round(0.05 * n), (r, n)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_quantiles_rank_error(spark, request, which):
    import math
    d = request.getfixturevalue(which)
    for r in quality.approx_quantiles(spark, d).collect():
        ds, c = r["dataset"], r["column_name"]
        vals = sorted(float(x[c]) for x in brute.bronze_dicts(d, ds)
                      if x[c] is not None and not (isinstance(x[c], float) and math.isnan(x[c])))
        assert r["n"] == len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            if not vals:
                assert got is None
                continue
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_frequent_values_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    counts, totals = {}, {}
    for ds, spec in brute.specs(d).items():
        for row in brute.bronze_dicts(d, ds):
            for _, c, t in spec["fields"]:
                if t == "double" or row[c] is None:
                    continue
                k = (ds, c, str(row[c]))
                counts[k] = counts.get(k, 0) + 1
                totals[(ds, c)] = totals.get((ds, c), 0) + 1
    got = {(r["dataset"], r["column_name"], r["value"]): r for r in quality.approx_frequent_values(spark, d).collect()}
    for k, n in counts.items():
        total = totals[k[:2]]
        if n >= 0.01 * total:
            assert k in got
        if n < 0.009 * total:
            assert k not in got
        if k in got:
            assert abs(got[k]["approx_count"] - n) <= 0.001 * total
            assert got[k]["n"] == total


def test_frequent_values_bound_holds_when_counters_are_cut(spark, small):
    """With few counters the summaries are reduced; counts stay upper bounds within n/(k+1)."""
    from tidewater.operators import profile as P
    from tidewater.plans.inputs import Inputs
    inp = Inputs(spark, small)
    k, support = 20, 0.1
    got = {(r["dataset"], r["column_name"], r["value"]): r
           for r in P.approx_frequent_values(inp.wide(), inp.specs, support=support, k=k).collect()}
    counts, totals = {}, {}
    for ds, spec in brute.specs(small).items():
        for row in brute.bronze_dicts(small, ds):
            for _, c, t in spec["fields"]:
                if t != "double" and row[c] is not None:
                    key = (ds, c, str(row[c]))
                    counts[key] = counts.get(key, 0) + 1
                    totals[(ds, c)] = totals.get((ds, c), 0) + 1
    for key, n in counts.items():
        total = totals[key[:2]]
        if n >= support * total:
            assert key in got
        if key in got:
            assert n <= got[key]["approx_count"] <= n + total / (k + 1)


@pytest.mark.parametrize("which", WHICH)
def test_record_value_drift(spark, request, which):
    import math
    d = request.getfixturevalue(which)
    series = {}
    for ds, spec in brute.specs(d).items():
        rows = brute.bronze_dicts(d, ds)
        for _, c, t in spec["fields"]:
            if t == "string":
                continue
            per_run = {}
            for r in rows:
                v = r[c]
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    per_run.setdefault((r["run_id"], r["source"]), []).append(float(v))
                else:
                    per_run.setdefault((r["run_id"], r["source"]), [])
            for (rid, src), vals in per_run.items():
                series[(rid, src, ds, c)] = vals
    got = {(r["run_id"], r["source"], r["dataset"], r["column_name"]): r
           for r in quality.record_value_drift(spark, d).collect()}
    assert set(got) == set(series)
    for k, vals in series.items():
        r = got[k]
        assert r["n"] == len(vals)
        if vals:
            assert abs(r["mean"] - sum(vals) / len(vals)) < 1e-6 * max(1.0, abs(r["mean"]))
            assert r["p50"] in vals
        prev = sorted(x[0] for x in series if x[1:] == k[1:] and x[0] < k[0])
        assert r["previous_run"] == (prev[-1] if prev else None)


def test_a_profile_of_more_pages_takes_more_tasks(spark, small, monkeypatch):
    from tidewater.plans import quality
    n = spark.read.parquet(f"{small}/api_responses.parquet").count()
    usual = {tuple(r)[:7] for r in quality.column_profile(spark, small).collect()}
    monkeypatch.setattr(quality, "PROFILED_PAGES", 10)
    profile = quality.column_profile(spark, small)
    assert f", {n // 10 + 1}), REPARTITION_BY_NUM" in profile._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[:7] for r in profile.collect()} == usual
