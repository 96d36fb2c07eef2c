"""Column statistics of bronze tables: null rates, profiles, top values, sketches.

All statistics of all columns of all datasets come from one grouped
aggregation over the multi-dataset bronze frame; the small per-group result
is then unpivoted to one row per column with ``inline``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import safe_rate
from tidewater.specs import DatasetSpec


def _inline_per_dataset(specs: list[DatasetSpec], entry: Callable[[DatasetSpec, str, str], Column]) -> Column:
    """inline(CASE dataset WHEN d THEN array(entry(d, col, type) for each col) ... END)."""
    out = None
    for s in specs:
        arr = F.array(*[entry(s, f.column_name, f.data_type) for f in s.fields])
        out = F.when(F.col("dataset") == s.dataset, arr) if out is None else out.when(F.col("dataset") == s.dataset, arr)
    return F.inline(out)


def _columns(specs: list[DatasetSpec]) -> dict[str, str]:
    out: dict[str, str] = {}
    for s in specs:
        for f in s.fields:
            out[f.column_name] = f.data_type
    return out


def null_rates(wide: DataFrame, run_grid: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """(run_id, source, dataset, column_name, rows, nulls, null_rate) for every run and column.

    Only SQL NULL counts here; empty strings and NaN are values.
    """
    cols = _columns(specs)
    placeholders = (run_grid.select("run_id", "source")
                    .withColumn("dataset", F.explode(F.array(*[F.lit(s.dataset) for s in specs])))
                    .withColumn("_row", F.lit(False)))
    data = wide.select("run_id", "source", "dataset", F.lit(True).alias("_row"), *cols) \
        .unionByName(placeholders, allowMissingColumns=True)
    aggs = [F.count_if("_row").alias("rows")] + \
           [F.count_if(F.col("_row") & F.col(c).isNull()).alias(f"_n_{c}") for c in cols]
    g = data.groupBy("run_id", "source", "dataset").agg(*aggs)
    entry = lambda s, c, t: F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").cast("bigint").alias("nulls"))
    return (g.select("run_id", "source", "dataset", "rows", _inline_per_dataset(specs, entry))
            .select("run_id", "source", "dataset", "column_name", F.col("rows").cast("bigint").alias("rows"),
                    "nulls", safe_rate(F.col("nulls"), F.col("rows")).alias("null_rate")))


def schema_snapshot(dataset_specs: DataFrame) -> DataFrame:
    """(dataset, position, column_name, data_type) from the declared field lists."""
    return (dataset_specs.select("dataset", F.posexplode("fields").alias("pos", "f"))
            .select("dataset", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("f.column_name").alias("column_name"), F.col("f.data_type").alias("data_type")))


def etl_stats(null_rate_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Null statistics with each column's declared position and type."""
    return (null_rate_rows.join(snapshot, ["dataset", "column_name"])
            .select("run_id", "source", "dataset", "column_name", "position", "data_type",
                    "rows", "nulls", "null_rate"))


def column_values(wide: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Long form (run_id, source, dataset, column_name, value) of every non-NULL bronze value.

    Values become their exact string form: doubles after folding -0.0 into
    0.0, so NaN is the single value 'NaN'.
    """
    def arr(s):
        return F.array(*[F.struct(F.lit(f.column_name).alias("column_name"),
                                  (F.col(f.column_name) + F.lit(0.0) if f.data_type == "double"
                                   else F.col(f.column_name)).cast("string").alias("value"))
                         for f in s.fields])
    entries = None
    for s in specs:
        entries = F.when(F.col("dataset") == s.dataset, arr(s)) if entries is None \
            else entries.when(F.col("dataset") == s.dataset, arr(s))
    return (wide.select("run_id", "source", "dataset", F.inline(entries))
            .filter(F.col("value").isNotNull()))


def column_profile(wide: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Per run, source, dataset and column: counts, distinct values, numeric range and mean, lengths.

    One pass over the long form of every value, NULLs included: the first
    aggregation is keyed by (run, source, dataset, column, value) and
    counts each value, removing repeats map-side; the second folds the
    values of a column into rows, NULLs, exact distinct count, numeric
    range and mean (over non-NaN values, weighted by their counts) and
    string lengths.  Values are exact strings (a double's string round-trips
    exactly), so no row is expanded once per DISTINCT aggregate.
    """
    types = _columns(specs)
    key = ["run_id", "source", "dataset", "column_name"]

    def arr(s):
        return F.array(*[F.struct(F.lit(f.column_name).alias("column_name"),
                                  (F.col(f.column_name) + F.lit(0.0) if f.data_type == "double"
                                   else F.col(f.column_name)).cast("string").alias("value"))
                         for f in s.fields])
    entries = None
    for s in specs:
        entries = F.when(F.col("dataset") == s.dataset, arr(s)) if entries is None \
            else entries.when(F.col("dataset") == s.dataset, arr(s))
    long = wide.select("run_id", "source", "dataset", F.inline(entries))
    per_value = long.groupBy(*key, "value").agg(F.count("*").alias("n"))
    is_str = F.col("column_name").isin([c for c, t in types.items() if t == "string"])
    num = F.when(~is_str & F.col("value").isNotNull() & (F.col("value") != "NaN"), F.col("value").cast("double"))
    length = F.when(is_str, F.length("value"))
    g = per_value.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.min(num).alias("min_num"), F.max(num).alias("max_num"),
        safe_rate(F.sum(num * F.col("n")), F.sum(F.when(num.isNotNull(), F.col("n")))).alias("mean_num"),
        F.min(length).cast("int").alias("min_len"), F.max(length).cast("int").alias("max_len"))
    return g.select(*key, "rows", "nulls", "distinct_values", "min_num", "max_num", "mean_num",
                    "min_len", "max_len")


def string_values(wide: DataFrame, specs: list[DatasetSpec], include_bigint: bool = False) -> DataFrame:
    """Long form (dataset, column_name, value) of string columns (and bigints as digits)."""
    kinds = ("string", "bigint") if include_bigint else ("string",)

    def arr(s):
        return F.array(*[F.struct(F.lit(f.column_name).alias("column_name"),
                                  F.col(f.column_name).cast("string").alias("value"))
                         for f in s.fields if f.data_type in kinds])
    out = None
    for s in specs:
        if not any(f.data_type in kinds for f in s.fields):
            continue
        out = F.when(F.col("dataset") == s.dataset, arr(s)) if out is None else out.when(F.col("dataset") == s.dataset, arr(s))
    return wide.select("dataset", F.inline(out)).filter(F.col("value").isNotNull())


def top_values(wide: DataFrame, specs: list[DatasetSpec], k: int = 5) -> DataFrame:
    """The k most frequent values of each string column; ties by value in code-point order.

    Counting combines map-side, so a hot default value costs one partial
    count per task; the top-k window keeps only k rows per column.
    """
    counts = string_values(wide, specs).groupBy("dataset", "column_name", "value").count()
    w = Window.partitionBy("dataset", "column_name").orderBy(F.col("count").desc(), F.col("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("dataset", "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint")))


def _every_dataset(per_dataset: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Per-dataset aggregates with a row for every declared dataset, even one without rows.

    The join runs after the aggregation, on at most one row per dataset.
    """
    names = per_dataset.sparkSession.createDataFrame([(s.dataset,) for s in specs], "dataset string")
    return names.join(per_dataset, "dataset", "left")


def record_id(specs: list[DatasetSpec]) -> Column:
    """Each row's record id: its dataset's id column."""
    out = None
    for s in specs:
        v = F.col(s.id_column).cast("bigint")
        out = F.when(F.col("dataset") == s.dataset, v) if out is None else out.when(F.col("dataset") == s.dataset, v)
    return out


def record_struct(specs: list[DatasetSpec]) -> Column:
    """A row's record columns other than its id, as one struct over all datasets' columns.

    A slot is NULL for datasets that lack the column or use it as their id,
    so within one dataset structs compare in that dataset's column order.
    """
    names: list[str] = []
    for s in specs:
        for c in s.columns:
            if c not in names:
                names.append(c)
    fields = []
    for c in names:
        owners = [s.dataset for s in specs if c in s.columns and c != s.id_column]
        fields.append(F.when(F.col("dataset").isin(owners), F.col(c)).alias(c))
    return F.struct(*fields)


def duplicate_records(wide: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Record ids on more than one bronze row of a run, and whether the copies agree.

    One keyed aggregation over all datasets.  Copies agree when the smallest
    and the largest record struct are equal (null-safe, NaN equal to NaN),
    which needs only min/max partial aggregates rather than the copies.
    """
    rows = wide.select("run_id", "source", "dataset", record_id(specs).alias("record_id"),
                       record_struct(specs).alias("_rec")).filter(F.col("record_id").isNotNull())
    g = (rows.groupBy("run_id", "source", "dataset", "record_id")
         .agg(F.count("*").alias("copies"), F.min("_rec").alias("_lo"), F.max("_rec").alias("_hi"))
         .filter(F.col("copies") > 1))
    return g.select("run_id", "source", "dataset", "record_id", F.col("copies").cast("bigint"),
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def approx_distinct_values(wide: DataFrame, specs: list[DatasetSpec], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column, over all runs.

    Values are unpivoted to (dataset, column_name, 64-bit hash of the typed
    value) and sketched with one HyperLogLog++ per column group, so long
    strings are not carried and each aggregation holds a single small
    sketch.  Strings hash their exact bytes; doubles hash their canonical
    bits after folding -0.0 into 0.0, so every NaN is one value.  Below a
    few thousand values the sketch counts linearly and is near exact; above,
    ``rsd`` is its standard error.
    """
    def hashed(c: str, t: str):
        v = F.col(c) + F.lit(0.0) if t == "double" else F.col(c)
        return F.when(F.col(c).isNotNull(), F.xxhash64(v))

    def arr(s):
        return F.array(*[F.struct(F.lit(f.column_name).alias("column_name"),
                                  hashed(f.column_name, f.data_type).alias("h"))
                         for f in s.fields])
    entries = None
    for s in specs:
        entries = F.when(F.col("dataset") == s.dataset, arr(s)) if entries is None \
            else entries.when(F.col("dataset") == s.dataset, arr(s))
    long = wide.select("dataset", F.inline(entries))
    g = long.groupBy("dataset", "column_name").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct"))
    names = wide.sparkSession.createDataFrame(
        [(s.dataset, f.column_name) for s in specs for f in s.fields], "dataset string, column_name string")
    # g has one row per declared (dataset, column): bounded by the spec tables
    out = names.join(g, ["dataset", "column_name"], "left")
    return out.select("dataset", "column_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))


def approx_quantiles(wide: DataFrame, specs: list[DatasetSpec], accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of every numeric column (Greenwald-Khanna sketches)."""
    nums = {c: t for c, t in _columns(specs).items() if t in ("bigint", "double")}
    aggs = []
    for c in nums:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"_n_{c}"), F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy).alias(f"_q_{c}")]
    g = _every_dataset(wide.groupBy("dataset").agg(*aggs), specs)
    out = None
    for s in specs:
        arr = F.array(*[F.struct(F.lit(f.column_name).alias("column_name"),
                                 F.coalesce(F.col(f"_n_{f.column_name}"), F.lit(0)).cast("bigint").alias("n"),
                                 F.col(f"_q_{f.column_name}")[0].alias("p50"),
                                 F.col(f"_q_{f.column_name}")[1].alias("p90"),
                                 F.col(f"_q_{f.column_name}")[2].alias("p99"))
                        for f in s.fields if f.data_type in ("bigint", "double")])
        out = F.when(F.col("dataset") == s.dataset, arr) if out is None else out.when(F.col("dataset") == s.dataset, arr)
    return g.select("dataset", F.inline(out))


#: Values tracked per column by the frequent-values sketch.
TRACKED_VALUES = 20_000


def approx_frequent_values(wide: DataFrame, specs: list[DatasetSpec], support: float = 0.01,
                           k: int = TRACKED_VALUES) -> DataFrame:
    """Values whose share of a column reaches ``support``, by Spark's ``approx_top_k`` sketch.

    Each column has one sketch of at most ``k`` values, merged from partial
    ones, so no shuffle carries every distinct value.  Double columns are left
    out; bigints count as their digits.
    """
    values = string_values(wide, specs, include_bigint=True).filter(F.col("value").isNotNull())
    most = min(int(1 / support) + 1, k)  # no more values can have that share
    top = values.groupBy("dataset", "column_name").agg(F.count("*").cast("bigint").alias("n"), F.expr(f"approx_top_k(value, {most}, {k})").alias("top"))
    return (top.select("dataset", "column_name", "n", F.inline("top").alias("value", "approx_count"))
            .filter(F.col("approx_count") >= F.lit(support) * F.col("n"))
            .select("dataset", "column_name", "value", F.col("approx_count").cast("bigint"), "n"))


def value_drift(wide: DataFrame, specs: list[DatasetSpec], accuracy: int = 10000) -> DataFrame:
    """Per run, source, dataset and numeric column: mean and median against the previous run.

    A silent change of unit or currency (cents for dollars, a new default)
    keeps row counts and null rates intact but moves the centre of a column.
    Means and approximate medians (non-NULL, non-NaN values) come from one
    aggregation per run; the previous run of each (source, dataset, column)
    series comes from ``lag`` over one row per run.
    """
    nums = {c: t for c, t in _columns(specs).items() if t in ("bigint", "double")}
    aggs = []
    for c in nums:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"_n_{c}"), F.avg(v).alias(f"_m_{c}"),
                 F.percentile_approx(v, 0.5, accuracy).alias(f"_q_{c}")]
    g = wide.groupBy("run_id", "source", "dataset").agg(*aggs)
    out = None
    for s in specs:
        arr = F.array(*[F.struct(F.lit(f.column_name).alias("column_name"),
                                 F.col(f"_n_{f.column_name}").cast("bigint").alias("n"),
                                 F.col(f"_m_{f.column_name}").alias("mean"),
                                 F.col(f"_q_{f.column_name}").cast("double").alias("p50"))
                        for f in s.fields if f.data_type in ("bigint", "double")])
        out = F.when(F.col("dataset") == s.dataset, arr) if out is None else out.when(F.col("dataset") == s.dataset, arr)
    long = g.select("run_id", "source", "dataset", F.inline(out))
    w = Window.partitionBy("source", "dataset", "column_name").orderBy("run_id")
    return (long.withColumn("previous_run", F.lag("run_id").over(w))
            .withColumn("previous_mean", F.lag("mean").over(w))
            .withColumn("previous_p50", F.lag("p50").over(w))
            .withColumn("mean_change", safe_rate(F.col("mean") - F.col("previous_mean"), F.abs(F.col("previous_mean"))))
            .select("run_id", "source", "dataset", "column_name", "n", "mean", "p50", "previous_run",
                    "previous_mean", "previous_p50", "mean_change"))
