"""Records followed over runs: versions, unchanged stretches, copies under other ids, and changed failures.

A snapshot is one row per run, source, dataset and record id.  Where only
equality matters, a record's values are carried as one digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.checks import column_type, failing, failing_record_ids, selected_checks
from tidewater.operators.profile import record_id, record_struct
from tidewater.specs import CheckSpec, DatasetSpec

SERIES = ("source", "dataset")


def _digest(wide: DataFrame, record: str) -> Column:
    """A digest of a record struct; NULLs are equal, and so are NaNs and zeros of either sign."""
    fields = wide.schema[record].dataType
    values = [F.col(record)[f.name] + F.lit(0.0) if f.dataType.simpleString() == "double" else F.col(record)[f.name] for f in fields]
    return F.sha2(F.to_json(F.struct(*[v.alias(f.name) for v, f in zip(values, fields, strict=True)])), 256)


def digests(wide: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """(run_id, source, dataset, record_id, digest, blank) of every run's records; repeats keep the smallest values.

    ``blank`` marks records without any value but their id.
    """
    rows = wide.select("run_id", *SERIES, record_id(specs).alias("record_id"), record_struct(specs).alias("_rec")).filter("record_id is not null")
    one = rows.groupBy("run_id", *SERIES, "record_id").agg(F.min("_rec").alias("_rec"))
    blank = F.forall(F.array(*[F.col("_rec")[f.name].isNull() for f in one.schema["_rec"].dataType]), lambda x: x)
    return one.select("run_id", *SERIES, "record_id", _digest(one, "_rec").alias("digest"), blank.alias("blank"))


def stale_records(snapshots: DataFrame, runs: int = 7) -> DataFrame:
    """Records of each feed's latest run whose values were the same in the last ``runs`` runs that hold them, or longer.

    Looks back from the latest run until a record's values differ; runs
    without the record are passed over.
    """
    back = Window.partitionBy(*SERIES, "record_id").orderBy(F.desc("run_id"))
    differs = F.when(F.col("digest") != F.first("digest").over(back), 1)
    seen = (snapshots.withColumn("_latest", F.first("run_id").over(back))
            .withColumn("_differs", differs).withColumn("_changed", F.count("_differs").over(back)).filter("_changed = 0"))
    since = seen.groupBy(*SERIES, "record_id").agg(
        F.first("_latest").alias("_latest"), F.min("run_id").alias("unchanged_since"), F.count("*").alias("unchanged_runs")).filter(F.col("unchanged_runs") >= runs)
    last = snapshots.groupBy(*SERIES).agg(F.max("run_id").alias("_latest"))  # one row per feed
    return since.join(last, [*SERIES, "_latest"]).select(*SERIES, "record_id", "unchanged_since", "unchanged_runs")


def copied_records(snapshots: DataFrame) -> DataFrame:
    """Records of a run that equal another one in all but the id, with the smallest such id as the original."""
    group = ["run_id", *SERIES, "digest"]
    rows = snapshots.filter("not blank")
    originals = rows.groupBy(*group).agg(F.min("record_id").alias("original_id"), F.count("*").alias("_n")).filter("_n > 1")
    return (rows.join(originals, group).filter("record_id != original_id")
            .select("run_id", *SERIES, "record_id", "original_id"))


def product_versions(appearances: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Versions of each key: its values, ``valid_from``, ``valid_to``, ``runs`` and the ``run_ids`` that hold it.

    ``appearances`` has one row per key and run.  A version ends where a value
    differs from the key's previous run; runs without the key end nothing.
    """
    order = Window.partitionBy(*key).orderBy("run_id")
    record = F.struct(*values)
    rows = appearances.withColumn("_new", F.when(F.lag("run_id").over(order).isNull() | ~record.eqNullSafe(F.lag(record).over(order)), 1))
    versions = (rows.withColumn("_version", F.count("_new").over(order)).groupBy(*key, "_version")
                .agg(F.first(record).alias("_r"), F.min("run_id").alias("valid_from"), F.sort_array(F.collect_list("run_id")).alias("run_ids")))
    return versions.select(*key, *[F.col(f"_r.{c}").alias(c) for c in values], "valid_from",
                           F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from")).alias("valid_to"),
                           F.size("run_ids").cast("bigint").alias("runs"), "run_ids")


def merged_versions(history: DataFrame, appearances: DataFrame, covers: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The versions after new appearances replace those of the runs and sources in ``covers``, wherever these lie in time."""
    earlier = history.select(*key, *values, F.explode("run_ids").alias("run_id")).join(covers, ["run_id", "source"], "left_anti")
    return product_versions(earlier.select(*key, *values, "run_id").unionByName(appearances.select(*key, *values, "run_id")), key, values)


def _failures(wide: DataFrame, specs: list[DatasetSpec], checks: list[CheckSpec]) -> DataFrame:
    """(run_id, source, dataset, record_id, failed): every record of every run, with the checks it fails."""
    ids = {s.dataset: s.id_column for s in specs}
    unique_ids = [c for c in checks if c.kind == "unique" and c.column_name == ids[c.dataset]]
    others = [c for c in checks if c.kind == "unique" and c.column_name and c not in unique_ids]
    flags = [F.when((F.col("dataset") == c.dataset) & failing(c, column_type(specs, checks, c.dataset, c.column_name) if c.column_name else "string"),
                    F.lit(c.spec_id).cast("bigint")) for c in checks if c.kind != "unique"]
    none = F.array().cast("array<bigint>")
    rows = wide.select("run_id", *SERIES, record_id(specs).alias("record_id"), (F.array_compact(F.array(*flags)) if flags else none).alias("_f"), F.lit(1).alias("_n"))
    if others:
        of = F.create_map(*[x for c in others for x in (F.lit(c.spec_id).cast("bigint"), F.lit(c.dataset))])
        rows = rows.unionByName(failing_record_ids(wide, specs, others).select(
            "run_id", "source", F.element_at(of, F.col("spec_id")).alias("dataset"), "record_id", F.array("spec_id").alias("_f"), F.lit(0).alias("_n")))
    one = (rows.filter("record_id is not null").select("run_id", *SERIES, "record_id", "_n", F.explode_outer("_f").alias("_c"))
           .groupBy("run_id", *SERIES, "record_id", "_c").agg(F.sum("_n").alias("_n"))
           .groupBy("run_id", *SERIES, "record_id").agg(F.collect_set("_c").alias("failed")))
    if not unique_ids:
        return one
    repeated = rows.filter("record_id is not null").groupBy("run_id", *SERIES, "record_id").agg(F.sum("_n").alias("_rows"))
    twice = F.array_compact(F.array(*[F.when((F.col("dataset") == c.dataset) & (F.col("_rows") > 1), F.lit(c.spec_id).cast("bigint")) for c in unique_ids]))
    return one.join(repeated, ["run_id", *SERIES, "record_id"]).select("run_id", *SERIES, "record_id", F.array_union("failed", twice).alias("failed"))


def failure_changes(wide: DataFrame, run_grid: DataFrame, specs: list[DatasetSpec], checks: list[CheckSpec]) -> DataFrame:
    """Per run, source and check: failing records, split by how they did at their last appearance.

    ``appeared`` were never there before, ``broken`` passed then, ``lasting``
    failed then too; ``fixed`` failed then and pass now.
    """
    chosen = selected_checks(checks, specs)
    order = Window.partitionBy(*SERIES, "record_id").orderBy("run_id")
    both = _failures(wide, specs, chosen).withColumn("_before", F.lag("failed").over(order))
    now, before = F.array_contains("failed", F.col("_c")), F.array_contains("_before", F.col("_c"))
    counted = (both.select("run_id", *SERIES, "failed", "_before", F.explode(F.array_union("failed", F.coalesce("_before", F.array().cast("array<bigint>")))).alias("_c"))
               .groupBy("run_id", *SERIES, F.col("_c").alias("spec_id")).agg(
                   F.count_if(now).alias("failing"), F.count_if(now & F.col("_before").isNull()).alias("appeared"),
                   F.count_if(now & ~before).alias("broken"), F.count_if(now & before).alias("lasting"), F.count_if(~now & before).alias("fixed")))
    each = F.array(*[F.struct(F.lit(c.dataset).alias("dataset"), F.lit(c.check_name).alias("check_name"), F.lit(c.spec_id).cast("bigint").alias("spec_id")) for c in chosen])
    counts = ["failing", "appeared", "broken", "lasting", "fixed"]
    return (run_grid.select("run_id", "source", F.inline(each)).join(counted, ["run_id", *SERIES, "spec_id"], "left").na.fill(0, counts)
            .select("run_id", *SERIES, "check_name", *counts))


def price_shifts(products: DataFrame, same: float = 0.01, least: float = 0.02) -> DataFrame:
    """Runs in which nine tenths of a source's prices changed by one factor since each product's previous run.

    That is a change of currency or unit, not ordinary repricing, which moves
    prices apart.  Factors within ``same`` of their median count as one; a
    median within ``least`` of 1 is no change.  ``products`` has one row per
    run, source and product; prices that are NULL, NaN or not positive are
    passed over.
    """
    order = Window.partitionBy("source", "product_id").orderBy("run_id")
    priced = products.filter("product_id is not null and price > 0 and not isnan(price)")
    factors = priced.select("run_id", "source", (F.col("price") / F.lag("price").over(order)).alias("factor")).filter("factor is not null")
    middle = F.percentile_approx("factor", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95))).alias("f")
    low, factor, high = (F.col("f")[i] for i in range(3))
    return (factors.groupBy("run_id", "source").agg(F.count("*").alias("products"), middle)
            .filter((low >= factor * (1 - same)) & (high <= factor * (1 + same)) & (F.abs(factor - 1) > least))
            .select("run_id", "source", "products", factor.alias("factor")))
