"""Jobs over the fetch log: page outcomes, landing manifest, source health, paging gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import fetch_log as FL
from tidewater.plans.inputs import Inputs
from tidewater.session import checkpoint_root
from tidewater.sources import responses as R
from tidewater.sources.envelopes import parse_envelopes

PAGE_SIZE = 30
#: Needed pages are listed in blocks of this many, so that no feed becomes one huge array.
PAGE_BLOCK = 100_000


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per page: attempts, success, final status, exhausted retries."""
    return FL.page_outcomes(Inputs(spark, tables_dir).responses)


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, source and dataset: pages landed and missing, finish time, lateness."""
    return FL.ingest_manifest(Inputs(spark, tables_dir).responses)


def source_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and source: attempts, errors, timeouts, retried and lost pages, duplicate landings."""
    return FL.source_health(Inputs(spark, tables_dir).responses)


def source_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from the start of the run day to the last landing and to the first failure, per run and source."""
    return FL.source_latency(Inputs(spark, tables_dir).responses)


def needed_pages(expected: DataFrame, page_size: int | str = PAGE_SIZE, feed: tuple[str, ...] = ("run_id", "source", "dataset")) -> DataFrame:
    """The ``feed`` columns and a page, for every page that ``expected`` records fill.

    ``page_size`` is a number or the name of a column; feeds without records or with a size under 1 have no pages.
    """
    size = F.lit(page_size) if isinstance(page_size, int) else F.col(page_size)
    sized = expected.withColumn("_size", size).filter("expected > 0 and _size > 0")
    last = sized.select(*feed, F.expr("(expected - 1) div _size").alias("last"))
    blocks = last.select(*feed, "last", F.explode(F.expr(f"sequence(0L, last div {PAGE_BLOCK})")).alias("block"))
    # dealt anew, a feed with a huge total spreads over tasks, and none holds more than a block's pages at once
    blocks = blocks.repartition(*feed, "block")
    first = F.col("block") * PAGE_BLOCK
    return blocks.select(*feed, F.explode(F.sequence(first, F.least(first + PAGE_BLOCK - 1, "last"))).alias("page"))


def paging_gaps(spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages a run needed (from the envelope total) but has no parsed response for, and why.

    Needed pages are generated per (run, source, dataset), first their
    blocks, then the pages of each block.  One keyed aggregation over the
    fetch log tells each page's total and state; it is saved, since both the
    expected totals and the pages read it.
    """
    inp = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    ok = F.col("http_status") == 200
    parsed = parse_envelopes(inp.responses.withColumn("body", F.when(ok, F.col("body"))), inp.specs)
    latest = F.max_by(F.struct("parsed", "total"), F.when(ok, F.struct("requested_at", "response_id")))
    pages = (parsed.select(*R.PAGE_KEY, "http_status", "requested_at", "response_id", "parsed", "total").groupBy(*R.PAGE_KEY)
             .agg(latest.alias("latest"), F.coalesce(F.bool_or(ok), F.lit(False)).alias("any_ok"))
             .select(*R.PAGE_KEY, F.coalesce("latest.parsed", F.lit(False)).alias("parsed"), "latest.total", "any_ok").checkpoint())
    expected = pages.filter("parsed").groupBy("run_id", "source", "dataset").agg(F.max("total").alias("expected"))
    gaps = needed_pages(expected, page_size).join(pages, R.PAGE_KEY, "left").filter("parsed is null or not parsed")
    reason = F.when(F.col("any_ok"), "unparsable").when(F.col("parsed").isNotNull(), "failed").otherwise("not_requested")
    return gaps.select(*R.PAGE_KEY, reason.alias("reason"))
