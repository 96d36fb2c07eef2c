"""Row-count checks: label each run's count against fixed bounds and recent runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.specs import DatasetSpec


def row_counts(wide: DataFrame, run_grid: DataFrame, datasets: list[str]) -> DataFrame:
    """(run_id, source, dataset, row_count) for every run of ``run_grid`` and dataset, 0 when empty.

    A placeholder row per (run, source, dataset) joins the bronze rows in
    one aggregation, so empty loads still get a count without a join.
    """
    placeholders = (run_grid.select("run_id", "source")
                    .withColumn("dataset", F.explode(F.array(*[F.lit(d) for d in datasets])))
                    .withColumn("_row", F.lit(False)))
    rows = wide.select("run_id", "source", "dataset", F.lit(True).alias("_row"))
    return (rows.unionByName(placeholders)
            .groupBy("run_id", "source", "dataset")
            .agg(F.count_if("_row").alias("row_count")))


def _by_dataset(specs: list[DatasetSpec], value) -> Column:
    out = None
    for s in specs:
        v = F.lit(value(s))
        out = F.when(F.col("dataset") == s.dataset, v) if out is None else out.when(F.col("dataset") == s.dataset, v)
    return out


def label_new_counts(counts: DataFrame, earlier: DataFrame, specs: list[DatasetSpec], **options) -> DataFrame:
    """``label_row_counts`` of new runs whose baseline reaches back into ``earlier`` counts of other runs."""
    new, old = counts.withColumn("_new", F.lit(True)), earlier.select(*counts.columns).withColumn("_new", F.lit(False))
    return label_row_counts(new.unionByName(old), specs, keep=("_new",), **options).filter("_new").drop("_new")


def label_row_counts(counts: DataFrame, specs: list[DatasetSpec], lookback: int = 7,
                     min_history: int = 3, tolerance_pct: int = 20, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label each count 'low', 'high', 'ok' or 'no_baseline'.

    Fixed bounds from the dataset spec apply first.  Otherwise ``s`` and ``k``
    are the sum and number of the up to ``lookback`` preceding runs of the
    same source and dataset; fewer than ``min_history`` gives 'no_baseline';
    the count n is 'low' when 100·n·k < s·(100 − tol) and 'high' when
    100·n·k > s·(100 + tol).  Integer arithmetic keeps the boundary exact.
    Each series is one row per run, so the window partitions stay small.
    """
    w = Window.partitionBy("source", "dataset").orderBy("run_id").rowsBetween(-lookback, -1)
    n = F.col("row_count")
    k = F.col("baseline_runs")
    s = F.col("baseline_sum")
    min_rows = _by_dataset(specs, lambda sp: sp.min_rows).cast("bigint")
    max_rows = _by_dataset(specs, lambda sp: sp.max_rows).cast("bigint")
    scaled = n.cast("decimal(38,0)") * 100 * k
    label = (F.when(min_rows.isNotNull() & (n < min_rows), "low")
             .when(max_rows.isNotNull() & (n > max_rows), "high")
             .when(k < min_history, "no_baseline")
             .when(scaled < s.cast("decimal(38,0)") * (100 - tolerance_pct), "low")
             .when(scaled > s.cast("decimal(38,0)") * (100 + tolerance_pct), "high")
             .otherwise("ok"))
    return (counts
            .withColumn("baseline_runs", F.count("row_count").over(w).cast("bigint"))
            .withColumn("baseline_sum", F.sum("row_count").over(w).cast("bigint"))
            .withColumn("label", label)
            .withColumn("passed", F.col("label").isin("ok", "no_baseline"))
            .select("run_id", "source", "dataset", "row_count", "baseline_runs", "baseline_sum", "label", "passed",
                    *keep))
