"""Ingestion from end to end: endpoints to page requests, fetches with retries, landed bodies, a manifest."""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.fetch import needed_pages
from tidewater.sources.envelopes import parse_envelopes
from tidewater.sources.http import Transport, record_attempts, urllib_transport
from tidewater.sources.landing import landed_pages, write_landing
from tidewater.sources.sinks import read_runs, write_runs
from tidewater.specs import DatasetSpec

FEED = ("run_id", "endpoint_id", "source", "dataset", "url", "page_size")


def page_urls(pages: DataFrame) -> DataFrame:
    """Requests for pages of feeds: the address asks for ``page_size`` records from the page's first on."""
    address = F.concat("url", F.lit("?limit="), "page_size", F.lit("&skip="), F.col("page") * F.col("page_size"))
    return pages.select("run_id", "endpoint_id", "source", "dataset", "page", address.alias("url"))


def ingest_endpoints(endpoints: DataFrame, run_ids: list[str], specs: list[DatasetSpec], out: str,
                     transport: Transport = urllib_transport, prepare: Optional[Callable[[DataFrame], DataFrame]] = None,
                     connections: Optional[int] = None, resume: bool = False, **fetch_options) -> DataFrame:
    """Fetch all pages of all endpoints for the given runs; return one manifest row per run and endpoint.

    ``endpoints`` has endpoint_id, source, dataset, url and page_size.  The
    first page of every feed is requested first; its total tells how many
    more there are.  If it fails, or names no total, the feed has no further
    pages.  A failed page stops no other.

    Under ``out``, ``attempts`` records every attempt with its error,
    ``landing`` holds each page's body and ``manifest`` the returned rows:
    pages requested and landed, attempts, and records, null ones included.
    All are replaced for these runs and sources only.  A job that stopped
    midway goes on where it was with ``resume``.

    ``prepare`` may add columns to the requests, such as a token for each
    source, which ``transport`` then sees.  ``connections`` is the number of
    parallel requests.
    """
    feeds = endpoints.withColumn("run_id", F.explode(F.array(*[F.lit(r) for r in run_ids]))).select(*FEED)
    grid = feeds.select("run_id", "source").distinct()

    def fetched(pages: DataFrame, name: str) -> DataFrame:
        requests = page_urls(pages)
        requests = prepare(requests) if prepare else requests
        requests = requests.repartition(connections) if connections else requests
        return record_attempts(requests, f"{out}/attempts/{name}", transport, resume, ("endpoint_id",), grid, **fetch_options)

    first = fetched(feeds.withColumn("page", F.lit(0).cast("bigint")), "first")
    totals = parse_envelopes(first.filter("error is null"), specs).select("run_id", "endpoint_id", F.col("total").alias("expected"))
    further = fetched(needed_pages(feeds.join(totals, ["run_id", "endpoint_id"]), "page_size", FEED).filter("page > 0"), "further")

    attempts = first.unionByName(further)
    landed = attempts.filter("error is null").withColumn("response_id", F.lit(None).cast("bigint"))
    write_landing(landed_pages(landed, specs), f"{out}/landing", grid)
    ok = F.col("error").isNull()
    sized = parse_envelopes(attempts.withColumn("body", F.when(ok, F.col("body"))), specs)
    counts = sized.groupBy("run_id", "endpoint_id").agg(
        F.count_distinct("page").alias("pages"), F.count_if(ok).alias("pages_landed"), F.count("*").alias("attempts"),
        F.sum(F.when(F.size("records") > 0, F.size("records")).otherwise(0)).cast("bigint").alias("records"))
    manifest = feeds.join(counts, ["run_id", "endpoint_id"]).select("run_id", "endpoint_id", "source", "dataset", "pages", "pages_landed", "attempts", "records")
    write_runs(manifest, f"{out}/manifest", covers=grid)
    return (read_runs(endpoints.sparkSession, f"{out}/manifest", manifest.schema, run_ids=run_ids)
            .join(grid, ["run_id", "source"], "left_semi").select(*manifest.columns))
