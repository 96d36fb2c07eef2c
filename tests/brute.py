"""Plain-Python versions of the flattening rules, used as test oracles.

They read rows with pandas and parse with the standard json module; they are
deliberately simple and row-at-a-time, for small inputs only.
"""

from __future__ import annotations

import json
import math

import pandas as pd


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def specs(tables_dir: str) -> dict:
    out = {}
    for _, r in load(tables_dir, "dataset_specs").iterrows():
        out[r["dataset"]] = {
            "record_path": r["record_path"],
            "fields": [(f["source_path"], f["column_name"], f["data_type"]) for f in r["fields"]],
            "required": list(r["required_columns"]),
            "keys": list(r["key_columns"]),
            "min_rows": r["min_rows"], "max_rows": r["max_rows"],
        }
    return out


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def typed(v, dtype):
    if v is None or isinstance(v, bool):
        return None
    if dtype == "bigint":
        return v if isinstance(v, int) and -2**63 <= v < 2**63 else None
    if dtype == "double":
        return float(v) if isinstance(v, (int, float)) else None
    return v if isinstance(v, str) else None


def chosen(tables_dir: str, dataset=None) -> pd.DataFrame:
    r = load(tables_dir, "api_responses")
    r = r[r["http_status"] == 200]
    if dataset:
        r = r[r["dataset"] == dataset]
    r = r.sort_values(["requested_at", "response_id"], ascending=False)
    return r.drop_duplicates(["run_id", "source", "dataset", "page"], keep="first")


def bronze(tables_dir: str, dataset: str) -> list[tuple]:
    spec = specs(tables_dir)[dataset]
    rows = []
    for _, r in chosen(tables_dir, dataset).iterrows():
        d = parse(r["body"])
        if not isinstance(d, dict):
            continue
        arr = d.get(spec["record_path"])
        if not isinstance(arr, list):
            continue
        for rec in arr:
            vals = [typed(rec.get(sp) if isinstance(rec, dict) else None, dt) for sp, _, dt in spec["fields"]]
            rows.append((r["run_id"], r["source"], *vals))
    return rows


def norm(v):
    """Hashable, comparable form: NaN -> 'NaN', floats rounded."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, list):
        return "array"
    if isinstance(v, dict):
        return "struct"
    return "string"


def inferred_fields(tables_dir: str) -> list[tuple]:
    sp = specs(tables_dir)
    acc = {}
    for _, r in chosen(tables_dir).iterrows():
        d = parse(r["body"])
        if not isinstance(d, dict):
            continue
        arr = d.get(sp[r["dataset"]]["record_path"])
        if not isinstance(arr, list):
            continue
        for rec in arr:
            if not isinstance(rec, dict):
                continue
            for k, v in rec.items():
                key = (r["run_id"], r["source"], r["dataset"], k)
                e = acc.setdefault(key, {"present": 0, "nulls": 0, "kinds": set()})
                e["present"] += 1
                kd = kind(v)
                if kd == "null":
                    e["nulls"] += 1
                else:
                    e["kinds"].add(kd)
    out = []
    for key, e in acc.items():
        ks = e["kinds"]
        if not ks:
            t = "null"
        elif "string" in ks:
            t = "string"
        elif len(ks) == 1:
            t = next(iter(ks))
        elif ks == {"bigint", "double"}:
            t = "double"
        else:
            t = "string"
        out.append((*key, t, e["present"], e["nulls"]))
    return out


# ---- checks, profiles and silver, row at a time ---------------------------------

TRIM = " \t\r\n"


def is_missing(v, dtype):
    if v is None:
        return True
    if dtype == "string":
        return v.strip(TRIM) == ""
    if dtype == "double":
        return isinstance(v, float) and math.isnan(v)
    return False


def bronze_dicts(tables_dir: str, dataset: str) -> list[dict]:
    spec = specs(tables_dir)[dataset]
    cols = ["run_id", "source"] + [c for _, c, _ in spec["fields"]]
    return [dict(zip(cols, r)) for r in bronze(tables_dir, dataset)]


def types_of(tables_dir: str, dataset: str) -> dict:
    return {c: t for _, c, t in specs(tables_dir)[dataset]["fields"]}


def runs(tables_dir: str) -> list[tuple]:
    r = load(tables_dir, "api_responses")
    return sorted(set(zip(r["run_id"], r["source"])))


def check_specs(tables_dir: str) -> list[dict]:
    return [r._asdict() if hasattr(r, "_asdict") else dict(r) for _, r in load(tables_dir, "check_specs").iterrows()]


def extra_values(tables_dir: str, dataset: str, key: str) -> list:
    """A raw record key read as a string, aligned with bronze rows."""
    spec = specs(tables_dir)[dataset]
    out = []
    for _, r in chosen(tables_dir, dataset).iterrows():
        d = parse(r["body"])
        if not isinstance(d, dict):
            continue
        arr = d.get(spec["record_path"])
        if not isinstance(arr, list):
            continue
        for rec in arr:
            out.append(typed(rec.get(key) if isinstance(rec, dict) else None, "string"))
    return out


def eval_rule(pred: str, row: dict):
    """The two rule shapes the declared specs use: 'a <= b' and 'a >= <number>'."""
    import re
    m = re.fullmatch(r"\s*(\w+)\s*(<=|>=|<|>|=)\s*(\w+|-?[0-9.]+)\s*", pred)
    if not m:
        raise ValueError(pred)
    a, op, b = m.groups()
    x = row.get(a)
    y = row.get(b) if b in row else float(b)
    if x is None or y is None:
        return None
    if (isinstance(x, float) and math.isnan(x)) or (isinstance(y, float) and math.isnan(y)):
        return op in ("<=", ">=", "=") and math.isnan(x) and math.isnan(y) if op != "=" else False
    return {"<=": x <= y, ">=": x >= y, "<": x < y, ">": x > y, "=": x == y}[op]


def suite(tables_dir: str, kinds=None, enabled_only=True) -> list[tuple]:
    import re
    out = []
    for c in check_specs(tables_dir):
        if enabled_only and not c["enabled"]:
            continue
        if kinds and c["kind"] not in kinds:
            continue
        ds = c["dataset"]
        rows = bronze_dicts(tables_dir, ds)
        types = types_of(tables_dir, ds)
        col = c["column_name"]
        if col is None and c["kind"] != "rule":
            col_key = "__none__"
            for r in rows:
                r[col_key] = None
            types[col_key] = "string"
        if col and col not in types:
            vals = extra_values(tables_dir, ds, col)
            for r, v in zip(rows, vals):
                r[col] = v
            types[col] = "string"
        name = col if col is not None or c["kind"] == "rule" else "__none__"
        per_run = {}
        for r in rows:
            per_run.setdefault((r["run_id"], r["source"]), []).append(r)
        for run in runs(tables_dir):
            rs = per_run.get(run, [])
            kind = c["kind"]
            col_out, col = col, name
            if kind == "missing":
                failed = sum(is_missing(r[col], types[col]) for r in rs)
            elif kind == "range":
                lo, hi = c["min_value"], c["max_value"]
                lo = None if lo is None or (isinstance(lo, float) and math.isnan(lo)) else lo
                hi = None if hi is None or (isinstance(hi, float) and math.isnan(hi)) else hi
                failed = sum(1 for r in rs if not is_missing(r[col], types[col])
                             and ((lo is not None and r[col] < lo) or (hi is not None and r[col] > hi)))
            elif kind == "format":
                pat = c["pattern"] or r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
                p = re.compile(pat.replace(r"\z", r"\Z"))
                failed = sum(1 for r in rs if not is_missing(r[col], types[col]) and not p.fullmatch(str(r[col])))
            elif kind == "in_set":
                allowed = set(c["allowed"]) if c["allowed"] is not None else set()
                failed = sum(1 for r in rs if not is_missing(r[col], types[col]) and r[col] not in allowed)
            elif kind == "rule":
                failed = sum(1 for r in rs if c["predicate"] and eval_rule(c["predicate"], r) is False)
            elif kind == "unique":
                counts = {}
                for r in rs:
                    if r[col] is not None:
                        counts[r[col]] = counts.get(r[col], 0) + 1
                failed = sum(n for n in counts.values() if n > 1)
            total = len(rs)
            observed = failed / total if total else None
            col = col_out
            out.append((run[0], run[1], ds, c["check_name"], col, total, failed, observed,
                        float(c["max_rate"]), observed is None or observed <= c["max_rate"]))
    return out


def row_count_labels(tables_dir: str, lookback=7, min_history=3, tol=20) -> list[tuple]:
    sp = specs(tables_dir)
    out = []
    for ds, spec in sp.items():
        counts = {}
        for r in bronze_dicts(tables_dir, ds):
            counts[(r["run_id"], r["source"])] = counts.get((r["run_id"], r["source"]), 0) + 1
        by_source = {}
        for run in runs(tables_dir):
            by_source.setdefault(run[1], []).append(run[0])
        for source, rids in by_source.items():
            series = [(rid, counts.get((rid, source), 0)) for rid in sorted(rids)]
            for i, (rid, n) in enumerate(series):
                prev = [c for _, c in series[max(0, i - lookback):i]]
                k, s = len(prev), (sum(prev) if prev else None)
                mx = spec["max_rows"]
                mx = None if mx is None or (isinstance(mx, float) and math.isnan(mx)) else mx
                if n < spec["min_rows"]:
                    label = "low"
                elif mx is not None and n > mx:
                    label = "high"
                elif k < min_history:
                    label = "no_baseline"
                elif 100 * n * k < s * (100 - tol):
                    label = "low"
                elif 100 * n * k > s * (100 + tol):
                    label = "high"
                else:
                    label = "ok"
                out.append((rid, source, ds, n, k, s, label, label in ("ok", "no_baseline")))
    return out


def null_rates(tables_dir: str) -> list[tuple]:
    out = []
    for ds, spec in specs(tables_dir).items():
        rows = bronze_dicts(tables_dir, ds)
        per_run = {}
        for r in rows:
            per_run.setdefault((r["run_id"], r["source"]), []).append(r)
        for run in runs(tables_dir):
            rs = per_run.get(run, [])
            for _, c, _ in spec["fields"]:
                nulls = sum(r[c] is None for r in rs)
                out.append((run[0], run[1], ds, c, len(rs), nulls, nulls / len(rs) if rs else None))
    return out


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def column_profile(tables_dir: str) -> list[tuple]:
    out = []
    for ds, spec in specs(tables_dir).items():
        per_run = {}
        for r in bronze_dicts(tables_dir, ds):
            per_run.setdefault((r["run_id"], r["source"]), []).append(r)
        for (rid, src), rs in per_run.items():
            for _, c, t in spec["fields"]:
                vals = [r[c] for r in rs if r[c] is not None]
                distinct = len({_key(v) for v in vals})
                if t == "string":
                    lens = [len(v) for v in vals]
                    out.append((rid, src, ds, c, len(rs), len(rs) - len(vals), distinct, None, None, None,
                                min(lens) if lens else None, max(lens) if lens else None))
                else:
                    nums = [float(v) for v in vals if not (isinstance(v, float) and math.isnan(v))]
                    out.append((rid, src, ds, c, len(rs), len(rs) - len(vals), distinct,
                                min(nums) if nums else None, max(nums) if nums else None,
                                sum(nums) / len(nums) if nums else None, None, None))
    return out


def duplicate_records(tables_dir: str) -> list[tuple]:
    out = []
    for ds, spec in specs(tables_dir).items():
        idc = spec["keys"][0]
        cols = [c for _, c, _ in spec["fields"]]
        groups = {}
        for r in bronze_dicts(tables_dir, ds):
            if r[idc] is not None:
                groups.setdefault((r["run_id"], r["source"], r[idc]), []).append(tuple(_key(r[c]) for c in cols))
        for (rid, src, i), recs in groups.items():
            if len(recs) > 1:
                out.append((rid, src, ds, i, len(recs), len(set(recs)) == 1))
    return out


def top_values(tables_dir: str, k=5) -> list[tuple]:
    out = []
    for ds, spec in specs(tables_dir).items():
        rows = bronze_dicts(tables_dir, ds)
        for _, c, t in spec["fields"]:
            if t != "string":
                continue
            counts = {}
            for r in rows:
                if r[c] is not None:
                    counts[r[c]] = counts.get(r[c], 0) + 1
            ranked = sorted(counts.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:k]
            for i, (v, n) in enumerate(ranked, 1):
                out.append((ds, c, i, v, n))
    return out


def min_record(recs: list[tuple]):
    """Smallest tuple with NULLs first and NaN largest, like Spark's struct ordering."""
    def key(rec):
        out = []
        for v in rec:
            if v is None:
                out.append((0, 0))
            elif isinstance(v, float) and math.isnan(v):
                out.append((2, 0))
            elif isinstance(v, str):
                out.append((1, v.encode("utf-8")))
            else:
                out.append((1, v))
        return out
    return min(recs, key=key)


def silver(tables_dir: str, dataset: str) -> list[tuple]:
    sp = specs(tables_dir)[dataset]
    types = types_of(tables_dir, dataset)
    idc = sp["keys"][0]
    cols = [c for _, c, _ in sp["fields"]]
    others = [c for c in cols if c != idc]
    rules = [c for c in check_specs(tables_dir) if c["dataset"] == dataset and c["kind"] == "rule" and c["enabled"]]
    per_run = {}
    for r in bronze_dicts(tables_dir, dataset):
        if any(is_missing(r[c], types[c]) for c in sp["required"]):
            continue
        if any(eval_rule(c["predicate"], r) is False for c in rules):
            continue
        per_run.setdefault((r["source"], r[idc], r["run_id"]), []).append(tuple(r[c] for c in others))
    table = {}
    for (src, i, rid) in sorted(per_run, key=lambda k: k[2]):
        rec = min_record(per_run[(src, i, rid)])
        first = table.get((src, i), (None, rid))[1]
        table[(src, i)] = (rec, first, rid)
    return [(src, i, *rec, first, last) for (src, i), (rec, first, last) in table.items()]


def rejection_summary(tables_dir: str) -> list[tuple]:
    counts = {}
    cs = check_specs(tables_dir)
    for ds, spec in specs(tables_dir).items():
        types = types_of(tables_dir, ds)
        rules = [c for c in cs if c["dataset"] == ds and c["kind"] == "rule" and c["enabled"]]
        for r in bronze_dicts(tables_dir, ds):
            reasons = [f"missing:{c}" for c in spec["required"] if is_missing(r[c], types[c])]
            reasons += [f"rule:{c['check_name']}" for c in rules if eval_rule(c["predicate"], r) is False]
            if reasons:
                reasons.append("*")
            for reason in reasons:
                k = (r["run_id"], r["source"], ds, reason)
                counts[k] = counts.get(k, 0) + 1
    return [(*k, n) for k, n in counts.items()]


def run_over_run(tables_dir: str) -> list[tuple]:
    out = []
    for ds, spec in specs(tables_dir).items():
        idc = spec["keys"][0]
        cols = [c for _, c, _ in spec["fields"]]
        others = [c for c in cols if c != idc]
        snap = {}
        for r in bronze_dicts(tables_dir, ds):
            if r[idc] is None:
                continue
            snap.setdefault(r["source"], {}).setdefault(r["run_id"], {}).setdefault(r[idc], []).append(
                tuple(r[c] for c in others))
        for src, by_run in snap.items():
            order = sorted(by_run)
            for prev, cur in zip(order, order[1:]):
                a = {i: tuple(_key(v) for v in min_record(v)) for i, v in by_run[prev].items()}
                b = {i: tuple(_key(v) for v in min_record(v)) for i, v in by_run[cur].items()}
                shared = set(a) & set(b)
                changed = sum(a[i] != b[i] for i in shared)
                out.append((cur, src, ds, prev, len(set(b) - set(a)), len(set(a) - set(b)), changed,
                            len(shared) - changed))
    return out


def envelopes(tables_dir: str) -> list[tuple]:
    sp = specs(tables_dir)
    r = load(tables_dir, "api_responses")
    r = r[r["http_status"] == 200].drop_duplicates("response_id")
    out = []
    for _, x in r.iterrows():
        d = parse(x["body"])
        ok = isinstance(d, dict)
        def num(k):
            v = d.get(k) if ok else None
            return v if isinstance(v, int) and not isinstance(v, bool) else None
        arr = d.get(sp[x["dataset"]]["record_path"]) if ok else None
        out.append((x["response_id"], x["run_id"], x["source"], x["dataset"], x["page"], ok,
                    num("total"), num("skip"), num("limit"), len(arr) if isinstance(arr, list) else None))
    return out


def completeness(tables_dir: str) -> list[tuple]:
    sp = specs(tables_dir)
    acc = {}
    for _, x in chosen(tables_dir).iterrows():
        d = parse(x["body"])
        if not isinstance(d, dict):
            continue
        key = (x["run_id"], x["source"], x["dataset"])
        e = acc.setdefault(key, [None, 0])
        t = d.get("total")
        if isinstance(t, int) and not isinstance(t, bool):
            e[0] = t if e[0] is None else max(e[0], t)
        arr = d.get(sp[x["dataset"]]["record_path"])
        e[1] += len(arr) if isinstance(arr, list) else 0
    r = load(tables_dir, "api_responses")
    out = []
    for key in sorted(set(zip(r["run_id"], r["source"], r["dataset"]))):
        exp, landed = acc.get(key, [None, 0])
        out.append((*key, exp, landed, exp is not None and landed == exp))
    return out


def references(tables_dir: str) -> list[tuple]:
    users = {(r["run_id"], r["source"], r["user_id"]) for r in bronze_dicts(tables_dir, "users")}
    out = []
    orders = bronze_dicts(tables_dir, "orders")
    for run in runs(tables_dir):
        rs = [o for o in orders if (o["run_id"], o["source"]) == run]
        orphans = [o for o in rs if o["user_id"] is not None and (run[0], run[1], o["user_id"]) not in users]
        out.append((run[0], run[1], len(rs), len(orphans), len({o["user_id"] for o in orphans}), not orphans))
    return out


# ---- streams --------------------------------------------------------------------

def counted(tables_dir: str):
    import datetime
    r = load(tables_dir, "api_responses")
    r = r[r["http_status"] == 200].drop_duplicates("response_id")
    out = []
    for _, x in r.iterrows():
        day = datetime.date.fromisoformat(x["run_id"]) + datetime.timedelta(days=4)
        deadline = datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc)
        if x["requested_at"].to_pydatetime() < deadline:
            out.append(x)
    return out


def stream_row_counts(tables_dir: str) -> list[tuple]:
    sp = specs(tables_dir)
    acc = {}
    for x in counted(tables_dir):
        d = parse(x["body"])
        arr = d.get(sp[x["dataset"]]["record_path"]) if isinstance(d, dict) else None
        e = acc.setdefault((x["run_id"], x["source"], x["dataset"]), [set(), 0, None])
        e[0].add(x["page"])
        e[1] += len(arr) if isinstance(arr, list) else 0
        t = x["requested_at"].to_pydatetime().astimezone(datetime_utc()).replace(tzinfo=None)
        e[2] = t if e[2] is None else max(e[2], t)
    return [(*k, len(v[0]), v[1], v[2]) for k, v in acc.items()]


def datetime_utc():
    import datetime
    return datetime.timezone.utc


def stream_check_missing(tables_dir: str) -> list[tuple]:
    sp = specs(tables_dir)
    acc = {}
    for x in counted(tables_dir):
        spec = sp[x["dataset"]]
        d = parse(x["body"])
        arr = d.get(spec["record_path"]) if isinstance(d, dict) else None
        if not isinstance(arr, list):
            continue
        types = {c: t for _, c, t in spec["fields"]}
        paths = {c: p for p, c, _ in spec["fields"]}
        for rec in arr:
            for c in spec["required"]:
                v = typed(rec.get(paths[c]) if isinstance(rec, dict) else None, types[c])
                e = acc.setdefault((x["run_id"], x["source"], x["dataset"], c), [0, 0])
                e[0] += 1
                e[1] += is_missing(v, types[c])
    return [(*k, v[0], v[1]) for k, v in acc.items()]


def incremental_records(tables_dir: str) -> list[tuple]:
    sp = specs(tables_dir)
    r = load(tables_dir, "api_responses")
    r = r[r["http_status"] == 200].drop_duplicates("response_id")
    out = []
    for _, x in r.iterrows():
        spec = sp[x["dataset"]]
        d = parse(x["body"])
        arr = d.get(spec["record_path"]) if isinstance(d, dict) else None
        if not isinstance(arr, list):
            continue
        idp = [p for p, c, _ in spec["fields"] if c == spec["keys"][0]][0]
        for pos, rec in enumerate(arr):
            rid = typed(rec.get(idp), "bigint") if isinstance(rec, dict) else None
            out.append((x["run_id"], x["source"], x["dataset"], x["page"], pos, rid, x["response_id"]))
    return out


def stream_alerts(tables_dir: str, recipients=("alerts@example.com",)) -> list[tuple]:
    s = load(tables_dir, "run_summaries")
    best = {}
    for _, x in s.iterrows():
        if x["summary"] is None or "ISSUES_FOUND=True" not in x["summary"]:
            continue
        k = (x["run_id"], x["source"])
        cand = (x["created_at"], x["summary_id"], x["summary"])
        if k not in best or cand[:2] < best[k][:2]:
            best[k] = cand
    out = []
    for (rid, src), (_, sid, text) in best.items():
        html = "<p>" + text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") + "</p>"
        out.append((rid, src, sid, list(recipients), "Data Quality Issue Detected", html))
    return out


# ---- landing quarantine, gaps, examples, rules ---------------------------------

def misfit(v, dtype):
    if v is None:
        return False
    if isinstance(v, bool):
        return True
    if dtype == "bigint":
        return not isinstance(v, int)
    if dtype == "double":
        return not isinstance(v, (int, float))
    return not isinstance(v, str)


def corrupt(tables_dir: str) -> list[tuple]:
    sp = specs(tables_dir)
    r = load(tables_dir, "api_responses")
    r = r[r["http_status"] == 200].drop_duplicates("response_id")
    out = []
    for _, x in r.iterrows():
        spec = sp[x["dataset"]]
        d = parse(x["body"])
        if d is None:
            out.append((x["response_id"], x["run_id"], x["source"], x["dataset"], x["page"], "unparsable", ()))
            continue
        arr = d.get(spec["record_path"]) if isinstance(d, dict) else None
        bad = set()
        for rec in arr if isinstance(arr, list) else []:
            if isinstance(rec, dict):
                for p, c, t in spec["fields"]:
                    if misfit(rec.get(p), t):
                        bad.add(c)
        if bad:
            out.append((x["response_id"], x["run_id"], x["source"], x["dataset"], x["page"], "bad_value",
                        tuple(sorted(bad))))
    return out


def gaps(tables_dir: str, page_size=30) -> list[tuple]:
    r = load(tables_dir, "api_responses")
    ch = chosen(tables_dir)
    parsed_pages = set()
    for _, x in ch.iterrows():
        if parse(x["body"]) is not None:
            parsed_pages.add((x["run_id"], x["source"], x["dataset"], x["page"]))
    any_row = set(zip(r["run_id"], r["source"], r["dataset"], r["page"]))
    ok200 = set(zip(*[r[r["http_status"] == 200][c] for c in ("run_id", "source", "dataset", "page")]))
    out = []
    for run_id, source, dataset, expected, _, _ in completeness(tables_dir):
        if expected is None:
            continue
        for page in range(0, -(-expected // page_size)):
            k = (run_id, source, dataset, page)
            if k in parsed_pages:
                continue
            reason = "unparsable" if k in ok200 else ("failed" if k in any_row else "not_requested")
            out.append((*k, reason))
    return out


def failure_examples(tables_dir: str) -> list[tuple]:
    return [(*key, failed, tuple(sorted(ids)[:5])) for key, (failed, ids, passed) in failing_ids(tables_dir).items() if not passed]


def failing_ids(tables_dir: str) -> dict:
    """Per run, source, dataset and check: failed rows, ids of the failing records, and whether it passed."""
    import re
    results = suite(tables_dir)
    sp = specs(tables_dir)
    cs = {c["check_name"]: c for c in check_specs(tables_dir)}
    out = {}
    for run_id, source, ds, name, col, total, failed, obs, thr, passed in results:
        c = cs[name]
        idc = sp[ds]["keys"][0]
        types = types_of(tables_dir, ds)
        rows = [r for r in bronze_dicts(tables_dir, ds) if (r["run_id"], r["source"]) == (run_id, source)]
        if col and col not in types:
            vals = extra_values(tables_dir, ds, col)
            allrows = bronze_dicts(tables_dir, ds)
            keep = [(r, v) for r, v in zip(allrows, vals) if (r["run_id"], r["source"]) == (run_id, source)]
            rows = []
            for r, v in keep:
                r[col] = v
                rows.append(r)
            types[col] = "string"
        kind = c["kind"]
        if kind == "missing":
            bad = [r for r in rows if is_missing(r[col] if col else None, types.get(col, "string"))]
        elif kind == "range":
            lo, hi = c["min_value"], c["max_value"]
            lo = None if lo is None or (isinstance(lo, float) and math.isnan(lo)) else lo
            hi = None if hi is None or (isinstance(hi, float) and math.isnan(hi)) else hi
            bad = [r for r in rows if not is_missing(r[col], types[col])
                   and ((lo is not None and r[col] < lo) or (hi is not None and r[col] > hi))]
        elif kind == "format":
            p = re.compile((c["pattern"] or r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z").replace(r"\z", r"\Z"))
            bad = [r for r in rows if not is_missing(r[col], types[col]) and not p.fullmatch(str(r[col]))]
        elif kind == "in_set":
            allowed = set(c["allowed"] or ())
            bad = [r for r in rows if not is_missing(r[col], types[col]) and r[col] not in allowed]
        elif kind == "rule":
            bad = [r for r in rows if c["predicate"] and eval_rule(c["predicate"], r) is False]
        else:
            counts = {}
            for r in rows:
                if r[col] is not None:
                    counts[r[col]] = counts.get(r[col], 0) + 1
            bad = [r for r in rows if r[col] is not None and counts[r[col]] > 1]
        out[run_id, source, ds, name] = failed, {r[idc] for r in bad if r[idc] is not None}, passed
    return out


def rules_applied(tables_dir: str) -> list[tuple]:
    rules = [c for c in check_specs(tables_dir) if c["dataset"] == "orders" and c["kind"] == "rule" and c["enabled"]]
    out = []
    for r in bronze(tables_dir, "orders"):
        d = dict(zip(["run_id", "source", "cart_id", "user_id", "cart_total", "cart_discounted_total",
                      "total_products", "total_quantity"], r))
        broken = tuple(sorted(c["check_name"] for c in rules if c["predicate"] and eval_rule(c["predicate"], d) is False))
        out.append((*r, broken, not broken))
    return out


def unusable_users(tables_dir: str) -> list[tuple]:
    spec = specs(tables_dir)["users"]
    types = types_of(tables_dir, "users")
    out = []
    cols = ["run_id", "source"] + [c for _, c, _ in spec["fields"]]
    for r in bronze(tables_dir, "users"):
        d = dict(zip(cols, r))
        reasons = tuple(sorted(f"missing:{c}" for c in spec["required"] if is_missing(d[c], types[c])))
        out.append((*r, reasons, not reasons))
    return out


# ---- drift and merged trends ------------------------------------------------------

def schema_drift(tables_dir: str) -> list[tuple]:
    rows = inferred_fields(tables_dir)
    by_series = {}
    for run_id, source, dataset, field, t, _, _ in rows:
        by_series.setdefault((source, dataset), {}).setdefault(run_id, {})[field] = t
    out = []
    for (source, dataset), runs_ in by_series.items():
        order = sorted(runs_)
        for prev, cur in zip(order, order[1:]):
            a, b = runs_[prev], runs_[cur]
            for f in set(a) | set(b):
                if f not in a:
                    out.append((cur, source, dataset, f, "added", None, b[f]))
                elif f not in b:
                    out.append((cur, source, dataset, f, "removed", a[f], None))
                elif a[f] != b[f]:
                    out.append((cur, source, dataset, f, "type_changed", a[f], b[f]))
    return out


def latest_history(tables_dir: str) -> dict:
    h = load(tables_dir, "check_results")
    best = {}
    for _, r in h.iterrows():
        col = r["column_name"] if isinstance(r["column_name"], str) else None
        k = (r["run_id"], r["source"], r["dataset"], r["check_name"], col)
        order = (r["written_at"], r["result_id"])
        if k not in best or order > best[k][0]:
            best[k] = (order, (r["total_rows"], r["failed_rows"], bool(r["passed"])))
    return {k: v[1] for k, v in best.items()}


def combined_series(tables_dir: str) -> dict:
    """Archived and landed results: (source, dataset, check, column) to (run_id, (total, failed, passed)) in run order."""
    hist = latest_history(tables_dir)
    specs_by_name = {c["check_name"]: c for c in check_specs(tables_dir)}
    new = {}
    for run_id, source, ds, name, col, total, failed, _, _, passed in suite(tables_dir):
        c = specs_by_name[name]
        key = (run_id, source, ds, c["kind"], name if c["kind"] == "rule" else col)
        if key not in new or c["spec_id"] < new[key][0]:
            new[key] = (c["spec_id"], (total, failed, passed))
    for run_id, source, ds, n, _, _, _, passed in row_count_labels(tables_dir):
        new[(run_id, source, ds, "row_count", None)] = (0, (n, 0 if passed else 1, passed))
    merged = dict(hist)
    merged.update({k: v[1] for k, v in new.items()})
    series = {}
    for (run_id, source, ds, check, col), v in merged.items():
        series.setdefault((source, ds, check, col), []).append((run_id, v))
    return {k: sorted(items) for k, items in series.items()}


def trends_all(tables_dir: str, window: int = 7) -> list[tuple]:
    out = []
    for (source, ds, check, col), items in combined_series(tables_dir).items():
        prev_rate = None
        for i, (run_id, (total, failed, passed)) in enumerate(items):
            rate = failed / total if total else None
            change = rate - prev_rate if (rate is not None and prev_rate is not None and i > 0) else None
            win = items[max(0, i - window + 1):i + 1]
            t = sum(x[1][0] for x in win)
            f = sum(x[1][1] for x in win)
            share = sum(1 for x in win if not x[1][2]) / len(win)
            out.append((run_id, source, ds, check, col, rate, change, f / t if t else None, share))
            prev_rate = rate
    return out


def row_count_labels_with_history(tables_dir: str, lookback=7, min_history=3, tol=20) -> list[tuple]:
    sp = specs(tables_dir)
    series = {}
    for (run_id, source, ds, check, col), (total, _, _) in latest_history(tables_dir).items():
        if check == "row_count":
            series.setdefault((source, ds), {})[run_id] = (int(total), False)
    landed = row_count_labels(tables_dir)
    for run_id, source, ds, n, _, _, _, _ in landed:
        series.setdefault((source, ds), {})[run_id] = (n, True)
    out = []
    for (source, ds), by_run in series.items():
        spec = sp[ds]
        order = sorted(by_run)
        for i, run_id in enumerate(order):
            n, is_new = by_run[run_id]
            if not is_new:
                continue
            prev = [by_run[r][0] for r in order[max(0, i - lookback):i]]
            k, s = len(prev), (sum(prev) if prev else None)
            mx = spec["max_rows"]
            mx = None if mx is None or (isinstance(mx, float) and math.isnan(mx)) else mx
            if n < spec["min_rows"]:
                label = "low"
            elif mx is not None and n > mx:
                label = "high"
            elif k < min_history:
                label = "no_baseline"
            elif 100 * n * k < s * (100 - tol):
                label = "low"
            elif 100 * n * k > s * (100 + tol):
                label = "high"
            else:
                label = "ok"
            out.append((run_id, source, ds, n, k, s, label, label in ("ok", "no_baseline")))
    return out
