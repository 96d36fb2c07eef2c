"""Shared loading of a deployment's input tables for the named jobs."""

from __future__ import annotations

from functools import cached_property
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.checks import extra_fields_for_checks
from tidewater.sources import responses as R
from tidewater.sources import tables
from tidewater.sources.envelopes import bronze_from_responses
from tidewater.sources.sinks import saved
from tidewater.specs import CheckSpec, DatasetSpec, spec_for


class Inputs:
    """Lazily read tables and specs from ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        # Of a key repeated within a JSON object the last value counts; by default such a document has no values at all.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def responses(self) -> DataFrame:
        return tables.responses(self.spark, self.tables_dir)

    @cached_property
    def runs(self) -> DataFrame:
        """Every (run_id, source) with any recorded attempt, saved."""
        return saved(R.runs(self.responses), "runs")

    @cached_property
    def specs(self) -> list[DatasetSpec]:
        return tables.dataset_specs(self.spark, self.tables_dir)

    @cached_property
    def checks(self) -> list[CheckSpec]:
        return tables.check_specs(self.spark, self.tables_dir)

    def spec(self, dataset: str) -> DatasetSpec:
        return spec_for(self.specs, dataset)

    def chosen(self, datasets: Optional[list[str]] = None) -> DataFrame:
        """The latest successful response of every page of the given datasets."""
        resp = self.responses
        if datasets is not None:
            resp = resp.filter(resp["dataset"].isin(datasets))
        return R.latest_success_per_page(resp)

    def chosen_envelopes(self) -> DataFrame:
        """Per page, the envelope summary of its latest successful response.

        Columns: run_id, source, dataset, page, response_id, parsed, total,
        skip, limit, n_records.  Bodies are parsed where they are read, so
        only these narrow columns cross the page-choice shuffle.
        """
        from pyspark.sql import functions as F

        from tidewater.sources.envelopes import parse_envelopes
        parsed = parse_envelopes(R.successful(self.responses), self.specs)
        n = F.size("records")
        slim = parsed.select(*R.PAGE_KEY, "response_id", "requested_at", "parsed", "total", "skip", "limit",
                             F.when(n >= 0, n).cast("bigint").alias("n_records"))
        from pyspark.sql import Window
        w = Window.partitionBy(*R.PAGE_KEY).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
        return slim.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")

    def wide(self, datasets: Optional[list[str]] = None, with_check_columns: bool = False) -> DataFrame:
        """The multi-dataset bronze frame.

        Memoized per selection, so every consumer within one job shares the
        same plan subtree and Spark reuses its shuffle.  Check-only columns
        are always carried for the full selection, which keeps one subtree.
        """
        key = tuple(datasets) if datasets is not None else None
        cache = self.__dict__.setdefault("_wide", {})
        if key not in cache:
            specs = self.specs if datasets is None else [self.spec(d) for d in datasets]
            extra = extra_fields_for_checks(specs, self.checks) if datasets is None or with_check_columns else None
            resp = self.responses
            if datasets is not None:
                resp = resp.filter(resp["dataset"].isin([s.dataset for s in specs]))
            cache[key] = bronze_from_responses(resp, specs, extra)
        return cache[key]
