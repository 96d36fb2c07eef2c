"""Repairing past runs: lost pages are fetched again and everything that rests on them is rebuilt."""

from __future__ import annotations

import uuid
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.fetch import PAGE_SIZE, needed_pages
from tidewater.plans.jobs import check_runs, rebuild_runs
from tidewater.session import checkpoint_root
from tidewater.sources.envelopes import parse_envelopes
from tidewater.sources.http import Transport, fetch_pages, urllib_transport
from tidewater.sources.landing import landed_pages, read_landing, write_landing
from tidewater.sources.rewrite import in_partitions
from tidewater.sources.sinks import saved
from tidewater.specs import CheckSpec, DatasetSpec

FEED = ["run_id", "source", "dataset"]
PAGE = [*FEED, "page"]


def repair_runs(spark: SparkSession, out: str, feeds: DataFrame, specs: list[DatasetSpec], checks: list[CheckSpec],
                transport: Transport = urllib_transport, prepare: Optional[Callable[[DataFrame], DataFrame]] = None,
                page_size: int = PAGE_SIZE, **fetch_options) -> DataFrame:
    """Fetch the lost pages of past runs in the daily job's folder ``out``; one row per feed that had lost pages.

    ``feeds`` has run_id, source, dataset and url.  A page is lost if the
    feed's total calls for it and no valid document of it was landed.  Where
    no total is known, the server's first page is asked for it; if that fails,
    one page is expected.

    Refetched pages are landed under the run they repair, marked as such;
    pages that were there are never replaced.  Only the repaired runs and
    sources get new bronze rows and check results.  Every attempt is recorded
    under ``out/repairs``.  A second repair asks only for pages still lost.
    """
    checkpoint_root(spark)
    folder = f"{out}/repairs/{uuid.uuid4().hex}"

    def fetched(pages: DataFrame, name: str) -> DataFrame:
        """Request pages, record the attempts, and return the documents that came back."""
        address = F.concat("url", F.lit(f"?limit={page_size}&skip="), F.col("page") * page_size)
        requests = pages.join(feeds, FEED).select(*PAGE, address.alias("url"))
        attempts = fetch_pages(prepare(requests) if prepare else requests, transport, **fetch_options)
        attempts.write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.schema(attempts.schema).parquet(f"{folder}/{name}").filter("error is null")

    run_ids = [r["run_id"] for r in feeds.select("run_id").distinct().collect()]
    feeds = saved(feeds, "feeds")
    landed = read_landing(spark, f"{out}/landing", run_ids).join(feeds.select(*FEED), FEED, "left_semi")
    there = parse_envelopes(landed, specs).filter("parsed").select(*PAGE, "total", "records").withColumn("records", F.greatest(F.coalesce(F.size("records"), F.lit(0)), F.lit(0)))
    there = there.checkpoint()  # numbers only; the landing is rewritten below
    known = there.groupBy(*FEED).agg(F.max("total").alias("expected"), F.sum("records").alias("records_before"))
    totals = feeds.select(*FEED).join(known, FEED, "left")

    unknown = totals.filter("expected is null").select(*FEED, F.lit(0).cast("bigint").alias("page"))
    first = fetched(unknown, "first")
    told = parse_envelopes(first, specs).select(*FEED, F.col("total").alias("told"))
    totals = totals.join(told, FEED, "left").withColumn("expected", F.coalesce("expected", "told", F.lit(1)))
    lost = needed_pages(totals, page_size).join(there.select(*PAGE), PAGE, "left_anti").checkpoint()
    asked = unknown.join(lost, PAGE, "left_semi")
    further = fetched(lost.join(asked, PAGE, "left_anti"), "further")
    back = first.join(lost.select(*PAGE), PAGE, "left_semi").unionByName(further)

    new = landed_pages(back.withColumn("response_id", F.lit(None).cast("bigint")), specs).withColumn("refetched", F.lit(True)).checkpoint()
    repaired = saved(new.select("run_id", "source").distinct(), "repaired")
    if not new.isEmpty():
        # An invalid document makes way for the page that was fetched in its stead.  Only partitions with a new page are written, so none is left empty.
        by = ("dataset", "run_id")
        changed = [tuple(r) for r in new.select(*by).distinct().collect()]
        kept = in_partitions(read_landing(spark, f"{out}/landing", marked=True), by, changed).join(saved(new.select(*PAGE), "refetched"), PAGE, "left_anti")
        write_landing(kept.unionByName(new), f"{out}/landing")
        rebuild_runs(spark, out, repaired, specs, checks)
        check_runs(spark, out, repaired, specs, checks)
    counts = new.groupBy(*FEED).agg(F.count("*").alias("refetched_pages"), F.sum(F.coalesce("records", F.lit(0))).alias("added"))
    before = F.coalesce("records_before", F.lit(0)).cast("bigint")
    return (lost.groupBy(*FEED).agg(F.count("*").alias("lost_pages")).join(totals, FEED).join(counts, FEED, "left")
            .select(*FEED, "lost_pages", F.coalesce("refetched_pages", F.lit(0)).alias("refetched_pages"), before.alias("records_before"),
                    (before + F.coalesce("added", F.lit(0))).cast("bigint").alias("records_after")))
