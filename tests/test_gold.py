"""Totals, sales and spending from nested lines against plain Python."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import brute
import pytest

from tidewater.operators import carts as K
from tidewater.plans import gold
from tidewater.specs import PRESETS

LINE = [("id", "bigint"), ("quantity", "bigint"), ("total", "double"), ("discountedTotal", "double")]


def carts(tables_dir):
    """Bronze orders as dicts with run_id, source, page, pos and typed lines (None without a products array)."""
    spec, out = brute.specs(tables_dir)["orders"], []
    for _, r in brute.chosen(tables_dir, "orders").iterrows():
        d = brute.parse(r["body"])
        records = d.get(spec["record_path"]) if isinstance(d, dict) else None
        for pos, rec in enumerate(records if isinstance(records, list) else []):
            rec = rec if isinstance(rec, dict) else {}
            lines = rec.get("products")
            row = {c: brute.typed(rec.get(p), t) for p, c, t in spec["fields"]}
            row["lines"] = [line if line is None else {k: brute.typed(line.get(k), t) if isinstance(line, dict) else None for k, t in LINE}
                            for line in lines] if isinstance(lines, list) else None
            out.append({**row, "run_id": r["run_id"], "source": r["source"], "page": r["page"], "pos": pos})
    return out


def numbers(values):
    return [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]


def wrong(row):
    lines = row["lines"]
    if lines is None:
        return 0, 0, 0, 0

    def total(key):
        values = [(line or {}).get(key) for line in lines]
        return None if None in values else sum(values)

    def apart(stated, got, most):
        return int(stated is not None and got is not None and abs(stated - got) > most)
    return (apart(row["total_products"], len(lines), 0), apart(row["total_quantity"], total("quantity"), 0),
            apart(row["cart_total"], total("total"), 0.005), apart(row["cart_discounted_total"], total("discountedTotal"), 0.005))


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_order_totals(spark, request, which):
    d = request.getfixturevalue(which)
    counts = {k: [0] * 5 for k in brute.runs(d)}
    for row in carts(d):
        group = counts[row["run_id"], row["source"]]
        for i, n in enumerate((1, *wrong(row))):
            group[i] += n
    got = gold.check_order_totals(spark, d).collect()
    assert brute.norm_rows(tuple(r) for r in got) == brute.norm_rows((*k, *v, not any(v[1:])) for k, v in counts.items())
    if which == "medium":
        assert any(r["wrong_count"] for r in got)


def counted(tables_dir):
    """One kept cart for each run, source and cart id."""
    spec = brute.specs(tables_dir)["orders"]
    rules = [c for c in brute.check_specs(tables_dir) if c["dataset"] == "orders" and c["kind"] == "rule" and c["enabled"]]
    kinds, others, groups = {c: t for _, c, t in spec["fields"]}, [c for _, c, _ in spec["fields"] if c != "cart_id"], defaultdict(list)
    for row in carts(tables_dir):
        if not any(brute.is_missing(row[c], kinds[c]) for c in spec["required"]) and all(brute.eval_rule(r["predicate"], row) is not False for r in rules):
            groups[row["run_id"], row["source"], row["cart_id"]].append(row)

    def order(row):
        values = [row[c] for c in others]
        return [(v is not None, isinstance(v, float) and math.isnan(v), 0 if v is None or v != v else v) for v in values], row["page"], row["pos"]
    return [min(rows, key=order) for rows in groups.values()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_product_sales(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    groups = defaultdict(list)
    for row in counted(d):
        for line in row["lines"] or []:
            if line is not None:
                groups[row["run_id"], row["source"], line["id"]].append((row["cart_id"], line["quantity"], line["discountedTotal"]))
    titles = defaultdict(list)
    for run, source, product, *rest in brute.bronze(d, "products"):
        titles[run, source, product].append(tuple(rest))
    want = []
    for (run, source, product), lines in groups.items():
        known = product is not None and (run, source, product) in titles
        want.append((run, source, product, brute.min_record(titles[run, source, product])[0] if known else None, known,
                     len({c for c, _, _ in lines}), sum(numbers(q for _, q, _ in lines)), float(sum(numbers(t for _, _, t in lines)))))
    for _ in range(2):  # a rerun over the same folder changes nothing
        got = gold.gold_product_sales(spark, d, f"{tmp_path}/sales")
        assert brute.norm_rows([*r[:7], round(r[7], 4)] for r in got.collect()) == brute.norm_rows([*r[:7], round(r[7], 4)] for r in want)


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_basket_pairs(spark, request, which):
    d, feeds = request.getfixturevalue(which), defaultdict(list)
    for row in counted(d):
        feeds[row["run_id"], row["source"]].append({line["id"] for line in row["lines"] or [] if line and line["id"] is not None})
    want = []
    for feed, baskets in feeds.items():
        single, pairs = Counter(p for b in baskets for p in b), Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
        best = sorted((-n, pair) for pair, n in pairs.items() if n >= 3)[:20]
        want += [(*feed, i, *pair, -n, round(-n * len(baskets) / (single[pair[0]] * single[pair[1]]), 6)) for i, (n, pair) in enumerate(best, 1)]
    got = gold.basket_pairs(spark, d).collect()
    assert want and brute.norm_rows([*r[:6], round(r[6], 6)] for r in got) == brute.norm_rows(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_customer_spending(spark, request, which):
    d = request.getfixturevalue(which)
    groups, users = defaultdict(list), defaultdict(list)
    for row in counted(d):
        groups[row["run_id"], row["source"], row["user_id"]].append(row)
    for run, source, user, *rest in brute.bronze(d, "users"):
        if user is not None:
            users[run, source, user].append(tuple(rest))
    want = []
    for key in groups.keys() | users.keys():
        names = brute.min_record(users[key])[:2] if key in users else (None, None)
        sums = [sum(numbers(r[c] for r in groups.get(key, []))) for c in ("total_quantity", "cart_total", "cart_discounted_total")]
        want.append((*key, key in users, *names, len(groups.get(key, [])), sums[0], round(float(sums[1]), 4), round(float(sums[2]), 4)))
    got = gold.gold_customer_spending(spark, d).collect()
    assert brute.norm_rows([*r[:8], round(r[8], 4), round(r[9], 4)] for r in got) == brute.norm_rows(want)


def test_odd_lines(spark):
    # Carts made up for this test: null lines, an empty array, NaN, a lines value that is no array, none at all, a repeated key.
    records = ['{"id": 1, "total": 0, "discountedTotal": 0, "totalProducts": 0, "totalQuantity": 0, "products": []}',
               '{"id": 2, "total": 5, "discountedTotal": 5, "totalProducts": 1, "totalQuantity": 9, "products": [null]}',
               '{"id": 3, "total": 5, "discountedTotal": NaN, "totalProducts": 3, "totalQuantity": 2, "products": [{"id": 7, "quantity": 2, "total": 5.004, "discountedTotal": 1}, null]}',
               '{"id": 4, "total": 5, "discountedTotal": 5, "totalProducts": 3, "totalQuantity": 2, "products": {"id": 7}}', '{"id": 5, "totalProducts": 3}', "null",
               '{"id": 6, "total": 6, "discountedTotal": 3, "totalProducts": 2, "totalQuantity": 4, "products": [{"id": 7, "quantity": 2, "total": 5, "discountedTotal": 1, "x": {"a": 1}}]}']
    body = f'{{"carts": [{", ".join(records)}], "total": 7, "skip": 0, "limit": 30}}'
    responses = spark.createDataFrame([("r", "a", "orders", 0, 1, "2026-01-01", 200, body), ("r", "b", "orders", 0, 2, "2026-01-01", 500, None)],
                                      "run_id string, source string, dataset string, page long, response_id long, requested_at string, http_status int, body string")
    orders = K.orders_with_lines(responses, PRESETS["orders"])
    got = K.order_totals_check(orders, responses.select("run_id", "source").distinct()).orderBy("source").collect()
    assert [tuple(r) for r in got] == [("r", "a", 7, 2, 1, 1, 1, False), ("r", "b", 0, 0, 0, 0, 0, True)]
