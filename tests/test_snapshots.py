"""Records followed over runs, bucketed tables and mergeable statistics, against plain Python."""

import math
import os
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from tidewater.operators.snapshots import price_shifts
from tidewater.plans import history as history_jobs
from tidewater.plans import snapshots


def same(df, want):
    assert brute.norm_rows(tuple(r) for r in df.collect()) == brute.norm_rows(want)


def records(tables_dir):
    """(source, dataset) to run to id to the record's comparable values."""
    out = defaultdict(lambda: defaultdict(dict))
    for dataset, spec in brute.specs(tables_dir).items():
        rows, key = defaultdict(list), spec["keys"][0]
        others = [c for _, c, _ in spec["fields"] if c != key]
        for r in brute.bronze_dicts(tables_dir, dataset):
            if r[key] is not None:
                rows[r["run_id"], r["source"], r[key]].append(tuple(r[c] for c in others))
        for (run, source, i), found in rows.items():
            out[source, dataset][run][i] = tuple(brute._key(v) for v in brute.min_record(found))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stale_records(spark, request, which):
    d, want = request.getfixturevalue(which), []
    for (source, dataset), runs in records(d).items():
        order = sorted(runs, reverse=True)
        for i, values in runs[order[0]].items():
            held = []
            for run in order:
                if i in runs[run]:
                    if runs[run][i] != values:
                        break
                    held.append(run)
            if len(held) >= 7:
                want.append((source, dataset, i, held[-1], len(held)))
    same(snapshots.stale_records(spark, d), want)


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_copied_records(spark, request, which):
    d, want = request.getfixturevalue(which), []
    for (source, dataset), runs in records(d).items():
        for run, held in runs.items():
            first = {}
            for i in sorted(held):
                if any(v != brute._key(None) for v in held[i]) and first.setdefault(held[i], i) != i:
                    want.append((run, source, dataset, i, first[held[i]]))
    same(snapshots.copied_records(spark, d), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_failure_changes(spark, request, which):
    d = request.getfixturevalue(which)
    failing, held, want = brute.failing_ids(d), records(d), []
    for (run, source, dataset, check), (_, now, _) in failing.items():
        counts = dict.fromkeys(["appeared", "broken", "lasting", "fixed"], 0)
        for i in held[source, dataset].get(run, {}):
            before = max((r for r, ids in held[source, dataset].items() if r < run and i in ids), default=None)
            failed = before and i in failing[before, source, dataset, check][1]
            if i in now:
                counts["appeared" if before is None else "lasting" if failed else "broken"] += 1
            elif failed:
                counts["fixed"] += 1
        want.append((run, source, dataset, check, len(now), *counts.values()))
    same(snapshots.failure_changes(spark, d), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_incidents(spark, request, which):
    d, want = request.getfixturevalue(which), []
    for (source, dataset, check, column), items in brute.combined_series(d).items():
        stretch = []
        for run, result in [*items, (None, (0, 0, True))]:
            if not result[2]:
                stretch.append((run, result))
            elif stretch:
                rates = [f / t for _, (t, f, _) in stretch if t and check != "row_count"]
                want.append((source, dataset, check, column, stretch[0][0], stretch[-1][0], len(stretch), max(rates, default=None), stretch[-1][0] == items[-1][0]))
                stretch = []
    same(history_jobs.quality_incidents(spark, d), want)


def part_of(spark, tables_dir, folder, condition):
    """The tables with only some of the responses."""
    os.makedirs(folder)
    for name in os.listdir(tables_dir):
        if name != "api_responses.parquet":
            os.symlink(f"{tables_dir}/{name}", f"{folder}/{name}")
    spark.read.parquet(f"{tables_dir}/api_responses.parquet").filter(condition).write.parquet(f"{folder}/api_responses.parquet")
    return folder


def test_versions_of_products_in_any_order(spark, odd, tmp_path):
    products, spec = defaultdict(dict), brute.specs(odd)["products"]
    kinds, rows = brute.types_of(odd, "products"), defaultdict(list)
    for r in brute.bronze_dicts(odd, "products"):
        if not any(brute.is_missing(r[c], kinds[c]) for c in spec["required"]):
            rows[r["source"], r["product_id"], r["run_id"]].append((r["title"], r["description"], r["price"], r["stock"]))
    for (source, product, run), found in rows.items():
        products[source, product][run] = brute.min_record(found)
    want = []
    for key, by_run in products.items():
        versions = []
        for run in sorted(by_run):
            if versions and versions[-1][0] == by_run[run]:
                versions[-1][2] += 1
            else:
                versions.append([by_run[run], run, 1])
        want += [(*key, *v[0], v[1], following[1] if following else None, v[2]) for v, following in zip(versions, [*versions[1:], None], strict=True)]
    same(snapshots.product_history(spark, odd), want)
    runs = sorted({run for by_run in products.values() for run in by_run})
    late, out = runs[len(runs) // 3::3], f"{tmp_path}/history"
    for i, chosen in enumerate([~F.col("run_id").isin(late), F.col("run_id").isin(late), F.col("run_id").isin(late[:2])]):
        loaded = snapshots.product_history(spark, part_of(spark, odd, f"{tmp_path}/{i}", chosen), out)
    same(loaded, want)


def test_trailing_statistics(spark, odd, tmp_path):
    runs = sorted({run for run, _ in brute.runs(odd)})
    out = f"{tmp_path}/sketches"
    for i, part in enumerate([runs[:5], runs[5:], runs[3:4]]):  # day by day, and one day again
        got = snapshots.trailing_column_stats(spark, part_of(spark, odd, f"{tmp_path}/{i}", F.col("run_id").isin(part)), out)
    got = {(r["run_id"], r["dataset"], r["column_name"]): tuple(r)[3:] for r in got.collect()}
    for dataset, spec in brute.specs(odd).items():
        rows = defaultdict(list)
        for r in brute.bronze_dicts(odd, dataset):
            rows[r["run_id"]].append(r)
        for i, run in enumerate(runs):
            held = [r for other in runs[max(0, i - 6):i + 1] for r in rows[other]]
            for _, column, kind in spec["fields"]:
                n_runs, n_rows, distinct, *quantiles = got.pop((run, dataset, column))
                values = [r[column] for r in held if r[column] is not None]
                exact = len({brute._key(v) for v in values})
                assert (n_runs, n_rows) == (min(i + 1, 7), len(held)) and abs(distinct - exact) <= round(0.05 * exact)
                numbers = sorted(v for v in values if kind != "string" and not math.isnan(v))
                for q, value in zip((0.5, 0.99), quantiles, strict=True):
                    if numbers:
                        low, high = numbers.index(value) + 1, len(numbers) - numbers[::-1].index(value)
                        rank = math.ceil(q * len(numbers))
                        assert low - 0.01 * len(numbers) <= rank <= high + 0.01 * len(numbers)
                    else:
                        assert value is None
    assert not got


def test_price_shifts(spark):
    """Made-up prices: source a switches currency in r2 and back in r4, b reprices each product by another factor, c changes nothing."""
    rows = []
    for i in range(1, 41):
        for run, factor in (("r1", 1), ("r2", 0.9), ("r3", 0.9), ("r4", 1)):
            rows.append((run, "a", i, None if i == 7 else math.nan if i == 8 and run == "r2" else 5.0 if i == 9 else round(i * 10.0 * factor, 2)))
            rows.append((run, "b", i, i * 10.0 * (1 + i / 100 if run == "r2" else 1)))
            rows.append((run, "c", i, i * 10.0))
    rows.append(("r1", "d", None, 1.0))
    products = spark.createDataFrame(rows, "run_id string, source string, product_id long, price double")
    got = sorted((r["run_id"], r["source"], r["products"], round(r["factor"], 3)) for r in price_shifts(products).collect())
    assert got == [("r2", "a", 38, 0.9), ("r4", "a", 39, 1.111)]
    assert price_shifts(products.limit(0)).isEmpty()
