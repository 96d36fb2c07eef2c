"""Choosing which landed HTTP responses stand for a page.

The fetch log holds every attempt: failures, retries, late refetches and
exact copies of the same landing.  A page is represented by its latest
successful response (latest ``requested_at``, then highest ``response_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ["run_id", "source", "dataset", "page"]
RUN_KEY = ["run_id", "source"]


def successful(responses: DataFrame) -> DataFrame:
    """Attempts that returned HTTP 200."""
    return responses.filter(F.col("http_status") == 200)


def latest_success_per_page(responses: DataFrame) -> DataFrame:
    """One status-200 response per (run_id, source, dataset, page).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most one body per page; exact
    copies of a landing tie and are interchangeable.
    """
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    return (successful(responses)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def latest_per_page(responses: DataFrame) -> DataFrame:
    """The latest attempt of each page, whatever its status."""
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    return responses.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def runs(responses: DataFrame) -> DataFrame:
    """Every (run_id, source) with any recorded attempt."""
    return responses.select(*RUN_KEY).distinct()


def run_datasets(responses: DataFrame, datasets: list[str]) -> DataFrame:
    """Every (run_id, source) crossed with the declared datasets, built by explode."""
    return runs(responses).withColumn("dataset", F.explode(F.array(*[F.lit(d) for d in datasets])))
