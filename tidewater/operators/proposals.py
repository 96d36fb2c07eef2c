"""Proposing checks from past runs, with limits that a feed's usual defects keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import is_missing, safe_rate
from tidewater.specs import DatasetSpec

#: Share of a column's values that a proposed range holds on either side, and of runs that keep a proposed rate.
USUAL_VALUES = 0.99
USUAL_RUNS = 0.95


def proposed_kinds(specs: list[DatasetSpec]) -> list[tuple[str, str, str, str]]:
    """(dataset, column, type, kind) of every check worth proposing.

    Every column may be missing too often, keys may repeat, and numbers that
    are no dataset's key may leave their usual range.
    """
    keys = {c for s in specs for c in s.key_columns}
    out = [(s.dataset, f.column_name, f.data_type, "missing") for s in specs for f in s.fields]
    out += [(s.dataset, c, s.type_of(c), "unique") for s in specs for c in s.key_columns]
    return out + [(s.dataset, f.column_name, f.data_type, "range") for s in specs for f in s.fields if f.data_type != "string" and f.column_name not in keys]


def _values(wide: DataFrame, kinds: list[tuple[str, str, str, str]]) -> DataFrame:
    """(run_id, source, dataset, column_name, value, n): how often each number occurs in a column."""
    columns = {(d, c): kind for d, c, kind, check in kinds if check == "range"}
    present = F.array(*[F.when((F.col("dataset") == d) & ~is_missing(F.col(c), kind), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")))
                        for (d, c), kind in columns.items()])
    return (wide.select("run_id", "source", "dataset", F.explode(F.array_compact(present)).alias("_v")).select("run_id", "source", "dataset", "_v.*")
            .groupBy("run_id", "source", "dataset", "column_name", "value").agg(F.count("*").alias("n")))


def _limits(values: DataFrame) -> DataFrame:
    """(dataset, column_name, min_value, max_value): the tightest bounds that the usual share of values keeps on each side.

    Works on distinct values with their counts, which are few next to the
    records; a column's counts are summed over all its values in order.
    """
    counts = values.groupBy("dataset", "column_name", "value").agg(F.sum("n").alias("n"))
    column = ["dataset", "column_name"]
    up = Window.partitionBy(*column).orderBy("value")
    down = Window.partitionBy(*column).orderBy(F.desc("value"))
    total = F.sum("n").over(Window.partitionBy(*column))
    share = F.lit(round(USUAL_VALUES * 100))
    rows = counts.select(*column, "value", (F.sum("n").over(up) * 100 >= share * total).alias("_upto"), (F.sum("n").over(down) * 100 >= share * total).alias("_from"))
    return rows.groupBy(*column).agg(F.max(F.when(F.col("_from"), F.col("value"))).alias("min_value"), F.min(F.when(F.col("_upto"), F.col("value"))).alias("max_value"))


def suggest_checks(wide: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """One row per proposed check: dataset, column_name, kind, min_value, max_value, max_rate, groups, failing_groups.

    ``groups`` are the runs and sources with records of the dataset.
    ``max_rate`` is the smallest failure share that 95 % of them keep;
    ``failing_groups`` exceed it.
    """
    kinds = proposed_kinds(specs)
    wide = wide.select("run_id", "source", "dataset", *dict.fromkeys(c for _, c, _, _ in kinds))
    group, check = ["run_id", "source", "dataset"], ["dataset", "column_name", "kind"]
    totals = wide.groupBy(*group).agg(F.count("*").alias("rows"), *[
        F.count_if((F.col("dataset") == d) & is_missing(F.col(c), kind)).alias(f"_m_{d}_{c}") for d, c, kind, k in kinds if k == "missing"])

    def named(column: str, kind: str, failed: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), failed.cast("bigint").alias("failed"))
    missing = F.lit(None)
    for s in specs:
        missing = F.when(F.col("dataset") == s.dataset, F.array(*[named(c, "missing", F.col(f"_m_{s.dataset}_{c}")) for c in s.columns])).otherwise(missing)
    failures = totals.select(*group, F.inline(missing))

    keys = F.array_compact(F.array(*[F.when((F.col("dataset") == d) & F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")))
                                     for d, c, _, k in kinds if k == "unique"]))
    repeats = (wide.select(*group, F.explode(keys).alias("_k")).groupBy(*group, "_k").agg(F.count("*").alias("n")).filter("n > 1")
               .groupBy(*group, "_k.column_name").agg(F.sum("n").alias("failed")).select(*group, "column_name", F.lit("unique").alias("kind"), "failed"))
    values = _values(wide, kinds)
    limits = _limits(values)
    outside = (values.join(limits, ["dataset", "column_name"]).filter("value < min_value or value > max_value")
               .groupBy(*group, "column_name").agg(F.sum("n").alias("failed")).select(*group, "column_name", F.lit("range").alias("kind"), "failed"))

    # Runs without a failure under a check count too.
    every = F.array(*[F.struct(F.lit(d).alias("_d"), F.lit(c).alias("column_name"), F.lit(k).alias("kind")) for d, c, _, k in kinds if k != "missing"])
    zero = totals.select(*group, F.inline(every)).filter("_d = dataset").select(*group, "column_name", "kind", F.lit(0).cast("bigint").alias("failed"))
    rates = (failures.unionByName(zero).unionByName(repeats).unionByName(outside).groupBy(*group, "column_name", "kind").agg(F.sum("failed").alias("failed"))
             .join(totals.select(*group, "rows"), group).withColumn("rate", safe_rate(F.col("failed"), F.col("rows"))))
    # again by distinct rates with their counts
    counts = rates.groupBy(*check, "rate").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*check).orderBy("rate")
    ranked = counts.withColumn("_upto", F.sum("n").over(order)).withColumn("groups", F.sum("n").over(Window.partitionBy(*check)))
    kept = F.col("_upto") * 100 >= F.col("groups") * round(USUAL_RUNS * 100)
    out = ranked.groupBy(*check).agg(F.min(F.when(kept, F.col("rate"))).alias("max_rate"), F.first("groups").alias("groups"), F.min(F.when(kept, F.col("_upto"))).alias("_passing"))
    limited = out.join(limits.withColumn("kind", F.lit("range")), check, "left").filter("kind != 'range' or max_value is not null")
    return limited.select(*check, "min_value", "max_value", "max_rate", "groups", (F.col("groups") - F.col("_passing")).alias("failing_groups"))


def as_check_specs(proposals: DataFrame) -> DataFrame:
    """Proposals in the form of declared checks, numbered from 1 in the order of dataset, column and kind."""
    order = Window.orderBy("dataset", "column_name", "kind")  # one row per column and kind
    return proposals.select(
        F.row_number().over(order).cast("bigint").alias("spec_id"), "dataset", F.concat_ws("_", F.lit("usual"), "kind", "column_name").alias("check_name"), "kind", "column_name",
        "min_value", "max_value", F.lit(None).cast("string").alias("pattern"), F.lit(None).cast("array<string>").alias("allowed"), "max_rate",
        F.lit(None).cast("string").alias("predicate"), F.lit("warn").alias("severity"), F.lit(True).alias("enabled"))
