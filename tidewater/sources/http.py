"""Fetching API pages over HTTP, a batch of pages per task.

Each request row is fetched with a timeout; any failure (HTTP 4xx/5xx,
timeout, connection error, a reply that is not JSON) is retried, up to three
attempts spaced two seconds apart, and every attempt becomes an output row.  Errors are data,
not exceptions, so one bad page never fails the job; the caller decides
what to do with exhausted pages.  The transport, clock and sleep are
injectable so the fetcher runs offline in tests.  Spark may rerun a task,
so write the result before anything reads it.
"""

from __future__ import annotations

import datetime
import json
import time
import urllib.error
import urllib.request
from typing import Callable, Optional

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.sinks import path_exists, read_runs, write_runs

TIMEOUT_SECONDS = 10.0
ATTEMPTS = 3
WAIT_SECONDS = 2.0
#: A task hands on its attempts in groups of so many, or of so many characters, and holds no more of them.
GROUP_ROWS = 200
GROUP_CHARS = 16_000_000

ATTEMPT_SCHEMA = ("run_id string, source string, dataset string, page bigint, url string, attempt int, "
                  "requested_at timestamp, http_status int, body string, error string")

# transport(request, attempt, timeout) -> (http_status, body); raise TimeoutError on a timeout.
Transport = Callable[[dict, int, float], tuple[Optional[int], Optional[str]]]


def urllib_transport(request: dict, attempt: int, timeout: float):
    """GET ``request['url']`` with the standard library."""
    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (TimeoutError, urllib.error.URLError) as e:
        if isinstance(e, TimeoutError) or isinstance(getattr(e, "reason", None), TimeoutError):
            raise TimeoutError(str(e))
        raise


def _utc_now(request: dict, attempt: int) -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def is_json(body: Optional[str]) -> bool:
    """Whether a reply is exactly one JSON document; NaN counts as a number."""
    try:
        json.loads(body, parse_int=len, parse_float=len)
        return True
    except (TypeError, ValueError, RecursionError):
        return False


def fetch_pages(requests: DataFrame, transport: Transport = urllib_transport, attempts: int = ATTEMPTS,
                wait_seconds: float = WAIT_SECONDS, timeout: float = TIMEOUT_SECONDS,
                sleep: Callable[[float], None] = time.sleep,
                clock: Callable[[dict, int], datetime.datetime] = _utc_now, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per attempt for each request (run_id, source, dataset, page, url, ...).

    An attempt succeeded if its ``error`` is NULL: HTTP 200 with a JSON body.
    ``transport`` sees every column of the request; those named in ``keep``
    are carried to the attempts.  Concurrency is the number of partitions of
    ``requests``: repartition it to the number of parallel connections a
    source allows.
    """
    names = [c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")] + list(keep)
    schema = ", ".join([ATTEMPT_SCHEMA, *[f"{c} {requests.schema[c].dataType.simpleString()}" for c in keep]])

    def attempts_of(req):
        for n in range(1, attempts + 1):
            at = clock(req, n)
            status, body, error = None, None, None
            try:
                status, body = transport(req, n, timeout)
                if status != 200:
                    error = f"HTTP {status}"
                elif not is_json(body):
                    error = "not JSON"
            except TimeoutError:
                error = f"timeout after {timeout:g}s"
            except Exception as e:  # any failure is retried, then recorded
                error = f"{type(e).__name__}: {e}"
            yield {**{c: req[c] for c in ("run_id", "source", "dataset", "page", "url", *keep)},
                   "attempt": n, "requested_at": at, "http_status": status, "body": body, "error": error}
            if error is None:
                return
            if n < attempts:
                sleep(wait_seconds)

    def run(batches):
        out, chars = [], 0
        for pdf in batches:
            for req in pdf.to_dict("records"):
                for row in attempts_of(req):
                    out.append(row)
                    chars += len(row["body"] or "")
                    if len(out) >= GROUP_ROWS or chars >= GROUP_CHARS:
                        yield pd.DataFrame(out, columns=names)
                        out, chars = [], 0
        if out:
            yield pd.DataFrame(out, columns=names)
    return requests.mapInPandas(run, schema)


def exhausted_pages(attempts: DataFrame) -> DataFrame:
    """Pages whose every attempt failed."""
    return (attempts.groupBy("run_id", "source", "dataset", "page")
            .agg(F.bool_or(F.col("error").isNull()).alias("ok"),
                 F.count("*").alias("attempts"))
            .filter(~F.col("ok")))


class PagesExhausted(RuntimeError):
    """Raised by ``ingest`` when some page failed every attempt."""


def record_attempts(requests: DataFrame, path: str, transport: Transport = urllib_transport, resume: bool = False,
                    keep: tuple[str, ...] = (), covers: Optional[DataFrame] = None, **fetch_options) -> DataFrame:
    """Fetch pages, record every attempt under ``path`` by run, and return the recorded attempts of these feeds.

    The attempts are written before anything reads them, so a task Spark
    reruns cannot make them disagree with what later stages see.  Earlier
    attempts of the same runs and sources are replaced.  To ``resume``, pages
    that were fetched successfully before are kept and not requested again.  ``covers`` lists the runs and sources
    whose attempts are replaced if some of them may have no request.
    """
    spark = requests.sparkSession
    feeds = requests.select("run_id", "source").distinct() if covers is None else covers
    page = ["run_id", "source", "dataset", "page", *keep]
    earlier = None
    if resume and path_exists(spark, path):
        schema = fetch_pages(requests, transport, keep=keep).schema
        recorded = read_runs(spark, path, schema).join(feeds, ["run_id", "source"], "left_semi")
        earlier = recorded.join(recorded.filter("error is null").select(*page), page, "left_semi")
        requests = requests.join(earlier.select(*page).distinct(), page, "left_anti")
    attempts = fetch_pages(requests, transport, keep=keep, **fetch_options)
    write_runs(attempts if earlier is None else attempts.unionByName(earlier), path, covers=feeds, compression="zstd")
    run_ids = [r["run_id"] for r in feeds.select("run_id").distinct().collect()]
    if not path_exists(spark, path):  # nothing was requested
        return spark.createDataFrame([], attempts.schema)
    return read_runs(spark, path, attempts.schema, run_ids=run_ids).join(feeds, ["run_id", "source"], "left_semi").select(*attempts.columns)


def ingest(requests: DataFrame, path: str, transport: Transport = urllib_transport, **fetch_options) -> DataFrame:
    """Record the attempts of all requests, then raise ``PagesExhausted`` if one of these pages failed every attempt."""
    recorded = record_attempts(requests, path, transport, **fetch_options)
    n = exhausted_pages(recorded).count()
    if n:
        raise PagesExhausted(f"{n} page(s) failed every attempt; see {path}")
    return recorded
