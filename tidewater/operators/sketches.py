"""Column statistics that merge: sketches kept per run answer for any span of runs without its records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.specs import DatasetSpec

#: Distinct counts are within about 0.8 % and ranks of quantiles within about 0.4 % of all values.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1000


def column_sketches(wide: DataFrame, run_grid: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """(run_id, dataset, column_name, rows, values, distinct, quantiles) of every bronze column over all sources.

    Runs without records have rows too, so that they replace what was stored for them.

    ``distinct`` is a HyperLogLog sketch of the non-NULL values, ``quantiles``
    a KLL sketch of a numeric column's values but NaN; ``values`` counts those.
    """
    columns = {f.column_name: f.data_type for s in specs for f in s.fields}

    def number(c: str) -> Column:
        value = F.col(c).cast("double")
        return F.when(~F.isnan(value), value)

    # hashed, so that equal values of any type are one, and so are all NaNs
    aggregates = [F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(DISTINCT_BITS)).alias(f"_d_{c}") for c in columns]
    for c, kind in columns.items():
        if kind != "string":
            aggregates += [F.kll_sketch_agg_double(number(c), F.lit(QUANTILE_SIZE)).alias(f"_q_{c}"), F.count(number(c)).alias(f"_n_{c}")]
    placeholders = run_grid.select("run_id", F.explode(F.array(*[F.lit(s.dataset) for s in specs])).alias("dataset")).distinct()
    rows = wide.select("run_id", "dataset", F.lit(1).alias("_row"), *columns).unionByName(placeholders, allowMissingColumns=True)
    per_run = rows.groupBy("run_id", "dataset").agg(F.count("_row").alias("rows"), *aggregates)

    def entry(c: str) -> Column:
        numeric = columns[c] != "string"
        return F.struct(F.lit(c).alias("column_name"), (F.col(f"_n_{c}") if numeric else F.lit(0).cast("bigint")).alias("values"),
                        F.col(f"_d_{c}").alias("distinct"), (F.col(f"_q_{c}") if numeric else F.lit(None).cast("binary")).alias("quantiles"))

    of_dataset = F.lit(None)
    for s in specs:
        of_dataset = F.when(F.col("dataset") == s.dataset, F.array(*[entry(c) for c in s.columns])).otherwise(of_dataset)
    return per_run.select("run_id", "dataset", "rows", F.inline(of_dataset))


def trailing_stats(sketches: DataFrame, run_ids: list[str], specs: list[DatasetSpec], span: int = 7) -> DataFrame:
    """Per run and column: rows, distinct values, median and 99th percentile over the last ``span`` runs up to it.

    Reads sketches only.  A run without records still ends a span.
    """
    spans = [(run_ids[i], other, min(i + 1, span)) for i in range(len(run_ids)) for other in run_ids[max(0, i - span + 1):i + 1]]
    runs = sketches.sparkSession.createDataFrame(spans, "run_id string, _held string, runs long")
    columns = F.array(*[F.struct(F.lit(s.dataset).alias("dataset"), F.lit(c).alias("column_name")) for s in specs for c in s.columns])
    grid = runs.select("run_id", "_held", "runs", F.inline(columns))
    held = grid.join(sketches.withColumnRenamed("run_id", "_held"), ["_held", "dataset", "column_name"], "left")
    merged = held.groupBy("run_id", "dataset", "column_name").agg(
        F.first("runs").alias("runs"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("values"), F.lit(0)).alias("_n"),
        F.hll_union_agg("distinct").alias("_d"), F.kll_merge_agg_double(F.when(F.col("values") > 0, F.col("quantiles"))).alias("_q"))

    def quantile(q: float) -> Column:
        return F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_q", F.lit(q)))
    return merged.select("run_id", "dataset", "column_name", "runs", "rows", F.coalesce(F.hll_sketch_estimate("_d"), F.lit(0)).cast("bigint").alias("approx_distinct"),
                         quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))
