"""Running library SQL in DuckDB over the Parquet tables, and comparing row sets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["api_responses", "run_summaries", "check_results", "check_specs", "dataset_specs"]


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    ka = sorted((tuple(norm(x) for x in r) for r in a), key=repr)
    kb = sorted((tuple(norm(x) for x in r) for r in b), key=repr)
    return ka == kb
