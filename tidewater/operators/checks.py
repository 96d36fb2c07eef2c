"""Declared checks over bronze tables.

Every row check of every dataset is one ``count_if`` in a single grouped
aggregation, so any number of checks costs one scan and one small shuffle
of partial counts.  Each dataset's first ``unique`` check rides along: the
aggregation runs in two levels, first keyed also by the checked value.
Each (run, source) of the fetch log gets a result row for every check of
its dataset, including runs whose bronze table is empty.

Result columns: run_id, source, dataset, check_name, column_name,
total_rows, failed_rows, observed, threshold, passed.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import is_missing, safe_rate
from tidewater.specs import CheckSpec, DatasetSpec, Field, spec_for

ROW_KINDS = ("missing", "range", "format", "in_set", "rule")
RESULT_COLUMNS = ["run_id", "source", "dataset", "check_name", "column_name",
                  "total_rows", "failed_rows", "observed", "threshold", "passed"]


def extra_fields_for_checks(specs: list[DatasetSpec], checks: list[CheckSpec]) -> dict[str, list[Field]]:
    """Record fields that checks name but the bronze table does not carry.

    Such a column is read from the record key of the same name, as a string
    (as a double for range checks).
    """
    out: dict[str, list[Field]] = {}
    for c in checks:
        if c.kind == "rule" or not c.column_name:
            continue
        try:
            spec = spec_for(specs, c.dataset)
        except KeyError:
            continue
        have = set(spec.columns) | {f.column_name for f in out.get(c.dataset, [])}
        if c.column_name not in have:
            dtype = "double" if c.kind == "range" else "string"
            out.setdefault(c.dataset, []).append(Field(c.column_name, c.column_name, dtype))
    return out


def column_type(specs: list[DatasetSpec], checks: list[CheckSpec], dataset: str, column: str) -> str:
    spec = spec_for(specs, dataset)
    if column in spec.columns:
        return spec.type_of(column)
    for f in extra_fields_for_checks(specs, checks).get(dataset, []):
        if f.column_name == column:
            return f.data_type
    return "string"


EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def failing(check: CheckSpec, dtype: str) -> Column:
    """Row-level test: does this row fail the check?  Never NULL.

    A check whose column is not declared sees NULL in every row; a format
    check without a pattern uses the email pattern; an in_set check without
    a list allows nothing; a rule without a predicate never fails.
    """
    if check.kind == "rule":
        if not check.predicate:
            return F.lit(False)
        return F.coalesce(~F.expr(check.predicate), F.lit(False))
    c = F.col(check.column_name) if check.column_name else F.lit(None).cast(dtype)
    present = ~is_missing(c, dtype)
    if check.kind == "missing":
        return is_missing(c, dtype)
    if check.kind == "range":
        out = F.lit(False)
        if check.min_value is not None:
            out = out | (c < F.lit(check.min_value))
        if check.max_value is not None:
            out = out | (c > F.lit(check.max_value))
        return present & out
    if check.kind == "format":
        full = r"\A(?:" + (check.pattern or EMAIL_PATTERN) + r")\z"
        return present & ~c.cast("string").rlike(full)
    if check.kind == "in_set":
        return present & ~c.cast("string").isin(list(check.allowed or ()))
    raise ValueError(f"not a row check kind: {check.kind}")


def selected_checks(checks: list[CheckSpec], specs: list[DatasetSpec], kinds=None, enabled_only=True) -> list[CheckSpec]:
    """The checks of known datasets that are of the given kinds, by default all enabled ones."""
    names = {s.dataset for s in specs}
    return [c for c in checks
            if c.dataset in names and (not enabled_only or c.enabled) and (kinds is None or c.kind in kinds)]


def _meta(c: CheckSpec) -> list[Column]:
    return [F.lit(c.spec_id).cast("bigint").alias("spec_id"), F.lit(c.kind).alias("kind"),
            F.lit(c.dataset).alias("check_dataset"),
            F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).cast("string").alias("column_name"),
            F.lit(float(c.max_rate)).alias("threshold")]


def _unique_failures(wide: DataFrame, checks: list[CheckSpec]) -> Optional[DataFrame]:
    """(run_id, source, spec_id, failed) for unique checks: rows whose value repeats."""
    uniq = [c for c in checks if c.kind == "unique" and c.column_name]
    if not uniq:
        return None
    pairs = F.array(*[F.when((F.col("dataset") == c.dataset) & F.col(c.column_name).isNotNull(),
                             F.struct(F.lit(c.spec_id).cast("bigint").alias("spec_id"),
                                      F.col(c.column_name).cast("string").alias("v")))
                      for c in uniq])
    vals = (wide.select("run_id", "source", F.explode(pairs).alias("u"))
            .filter(F.col("u").isNotNull())
            .select("run_id", "source", "u.spec_id", "u.v"))
    counts = vals.groupBy("run_id", "source", "spec_id", "v").count()
    return (counts.filter(F.col("count") > 1)
            .groupBy("run_id", "source", "spec_id").agg(F.sum("count").alias("unique_failed")))


def run_checks(wide: DataFrame, run_grid: DataFrame, specs: list[DatasetSpec],
               checks: list[CheckSpec], kinds=None, enabled_only: bool = True, with_counts: bool = False):
    """Results of the chosen checks for every (run_id, source) of ``run_grid``.

    ``wide`` is the multi-dataset bronze frame (``wide_bronze``), read before
    any row is rejected.  ``run_grid`` holds (run_id, source) pairs; runs
    with no bronze rows get total_rows 0 and pass every row check.

    One pass: the first aggregation is keyed by (run, source, dataset) and
    the value of each dataset's first ``unique`` check, summing every row
    check's failures; the second drops that value, adding the rows of values
    seen more than once.  A repeated value therefore costs one partial row,
    and the landed bodies are scanned and parsed once.  Further ``unique``
    checks on the same dataset take one extra keyed count each.

    With ``with_counts`` it returns (results, counts), where counts is
    (run_id, source, dataset, row_count) from the same aggregation; the
    small aggregated frame is checkpointed so both read one pass.
    """
    chosen = selected_checks(checks, specs, kinds, enabled_only)
    datasets = [s.dataset for s in specs]
    placeholders = (run_grid.select("run_id", "source")
                    .withColumn("dataset", F.explode(F.array(*[F.lit(d) for d in datasets])))
                    .withColumn("_row", F.lit(False)))
    needed = sorted({c.column_name for c in chosen if c.kind != "rule" and c.column_name}
                    | {col for s in specs for col in s.columns})
    rows = wide.select("run_id", "source", "dataset", F.lit(True).alias("_row"),
                       *[c for c in needed if c in wide.columns])
    data = rows.unionByName(placeholders, allowMissingColumns=True)

    uniq = [c for c in chosen if c.kind == "unique" and c.column_name]
    primary: dict[str, CheckSpec] = {}
    for c in uniq:
        primary.setdefault(c.dataset, c)
    extra_uniq = [c for c in uniq if primary[c.dataset] is not c]
    uv = None
    for d, c in primary.items():
        v = F.col(c.column_name).cast("string")
        uv = F.when(F.col("dataset") == d, v) if uv is None else uv.when(F.col("dataset") == d, v)
    data = data.withColumn("_uv", uv if uv is not None else F.lit(None).cast("string"))

    first = [F.count_if(F.col("_row")).alias("total_rows"),
             F.count_if(F.col("_row") & F.col("_uv").isNotNull()).alias("_uv_rows")]
    row_checks = [c for c in chosen if c.kind != "unique"]
    for c in row_checks:
        dtype = column_type(specs, checks, c.dataset, c.column_name) if c.column_name else "string"
        first.append(F.count_if(F.col("_row") & (F.col("dataset") == c.dataset)
                                & failing(c, dtype)).alias(f"_f{c.spec_id}"))
    per_value = data.groupBy("run_id", "source", "dataset", "_uv").agg(*first)
    second = [F.sum("total_rows").alias("total_rows"),
              F.sum(F.when(F.col("_uv").isNotNull() & (F.col("_uv_rows") > 1), F.col("_uv_rows"))
                    .otherwise(0)).alias("_dup_rows")]
    second += [F.sum(f"_f{c.spec_id}").alias(f"_f{c.spec_id}") for c in row_checks]
    grouped = per_value.groupBy("run_id", "source", "dataset").agg(*second)
    if with_counts:
        from tidewater.session import checkpoint_root
        checkpoint_root(grouped.sparkSession)
        grouped = grouped.checkpoint(eager=True)

    def failed_of(c: CheckSpec):
        if c.kind != "unique":
            return F.col(f"_f{c.spec_id}")
        if primary.get(c.dataset) is c:
            return F.col("_dup_rows")
        return F.lit(0)
    per_check = F.array(*[F.struct(*_meta(c), failed_of(c).cast("bigint").alias("row_failed")) for c in chosen])
    long = (grouped.select("run_id", "source", "dataset", "total_rows", F.inline(per_check))
            .filter(F.col("check_dataset") == F.col("dataset")).drop("check_dataset"))

    more = _unique_failures(wide, extra_uniq)
    if more is not None:
        long = long.join(more, ["run_id", "source", "spec_id"], "left")
        failed = F.col("row_failed") + F.coalesce(F.col("unique_failed"), F.lit(0))
    else:
        failed = F.col("row_failed")
    observed = safe_rate(F.col("failed_rows"), F.col("total_rows"))
    results = (long.withColumn("failed_rows", failed.cast("bigint"))
               .withColumn("total_rows", F.col("total_rows").cast("bigint"))
               .withColumn("observed", observed)
               .withColumn("passed", F.col("observed").isNull() | (F.col("observed") <= F.col("threshold")))
               .select(*RESULT_COLUMNS, "spec_id", "kind"))
    if with_counts:
        counts = grouped.select("run_id", "source", "dataset", F.col("total_rows").cast("bigint").alias("row_count"))
        return results, counts
    return results


def failing_record_ids(wide: DataFrame, specs: list[DatasetSpec], checks: list[CheckSpec]) -> DataFrame:
    """(run_id, source, spec_id, record_id) of rows failing each enabled check."""
    chosen = selected_checks(checks, specs)
    ids = {s.dataset: s.id_column for s in specs}
    row_checks = [c for c in chosen if c.kind != "unique"]
    parts = []
    if row_checks:
        flags = F.array(*[F.when((F.col("dataset") == c.dataset)
                                 & failing(c, column_type(specs, checks, c.dataset, c.column_name)
                                           if c.column_name else "string"),
                                 F.lit(c.spec_id).cast("bigint")) for c in row_checks])
        rec_id = None
        for d, col in ids.items():
            rec_id = F.when(F.col("dataset") == d, F.col(col)) if rec_id is None \
                else rec_id.when(F.col("dataset") == d, F.col(col))
        parts.append(wide.select("run_id", "source", rec_id.cast("bigint").alias("record_id"),
                                 F.explode(flags).alias("spec_id")).filter(F.col("spec_id").isNotNull()))
    for c in [c for c in chosen if c.kind == "unique" and c.column_name]:
        rows = wide.filter((F.col("dataset") == c.dataset) & F.col(c.column_name).isNotNull()) \
            .select("run_id", "source", F.col(c.column_name).cast("string").alias("v"),
                    F.col(ids[c.dataset]).cast("bigint").alias("record_id"))
        dup = rows.groupBy("run_id", "source", "v").count().filter(F.col("count") > 1).drop("count")
        parts.append(rows.join(dup, ["run_id", "source", "v"], "left_semi")
                     .select("run_id", "source", "record_id", F.lit(c.spec_id).cast("bigint").alias("spec_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failure_examples(wide: DataFrame, specs: list[DatasetSpec], checks: list[CheckSpec],
                     n: int = 5) -> DataFrame:
    """For each failed enabled check of a run: failed_rows and the n smallest failing record ids.

    One pass over bronze: every row emits (check, record id) for each check
    it fails, plus a row-count marker; for a ``unique`` check on the id
    column it emits its id, and ids seen more than once are the failures.
    One keyed aggregation on (run, source, dataset, check, id) then gives
    failed rows, totals and distinct ids; a row_number <= n window (limited
    per task before its shuffle) picks the examples.  A ``unique`` check on
    another column needs the rows behind each repeated value and takes one
    keyed join.
    """
    chosen = selected_checks(checks, specs)
    idcol = {s.dataset: s.id_column for s in specs}
    rid = None
    for d, col in idcol.items():
        v = F.col(col).cast("bigint")
        rid = F.when(F.col("dataset") == d, v) if rid is None else rid.when(F.col("dataset") == d, v)
    single = [c for c in chosen if c.kind != "unique" or c.column_name == idcol.get(c.dataset)]
    other = [c for c in chosen if c.kind == "unique" and c.column_name and c.column_name != idcol.get(c.dataset)]
    marker = F.struct(F.lit(-1).cast("bigint").alias("spec_id"), F.lit(None).cast("bigint").alias("key"))
    elems = [marker]
    for c in single:
        if c.kind == "unique":
            cond = (F.col("dataset") == c.dataset) & F.col(c.column_name).isNotNull()
        else:
            dtype = column_type(specs, checks, c.dataset, c.column_name) if c.column_name else "string"
            cond = (F.col("dataset") == c.dataset) & failing(c, dtype)
        elems.append(F.when(cond, F.struct(F.lit(c.spec_id).cast("bigint").alias("spec_id"), rid.alias("key"))))
    x = (wide.select("run_id", "source", "dataset", F.explode(F.array(*elems)).alias("e"))
         .filter(F.col("e").isNotNull()).select("run_id", "source", "dataset", "e.spec_id", "e.key"))
    g = x.groupBy("run_id", "source", "dataset", "spec_id", "key").agg(F.count("*").alias("n"))
    uniq_ids = [c.spec_id for c in single if c.kind == "unique"]
    is_u = F.col("spec_id").isin(uniq_ids) if uniq_ids else F.lit(False)
    g = g.withColumn("fail_n", F.when(is_u, F.when(F.col("n") > 1, F.col("n")).otherwise(0)).otherwise(F.col("n")))
    # Three consumers read g; a reliable checkpoint of the failing ids and
    # per-run totals keeps the landed bodies to a single scan.
    from tidewater.session import checkpoint_root
    checkpoint_root(g.sparkSession)
    g = g.filter("fail_n > 0").checkpoint(eager=True)
    if other:
        extra = failing_record_ids(wide, specs, other)
        extra_g = (extra.groupBy("run_id", "source", "spec_id", F.col("record_id").alias("key"))
                   .agg(F.count("*").alias("n"))
                   .withColumn("fail_n", F.col("n")))
        ds_of = F.create_map(*[x for c in other for x in (F.lit(c.spec_id), F.lit(c.dataset))])
        g = g.unionByName(extra_g.withColumn("dataset", F.element_at(ds_of, F.col("spec_id"))))
    per = g.groupBy("run_id", "source", "dataset", "spec_id").agg(F.sum("fail_n").alias("failed_rows"))
    totals = per.filter(F.col("spec_id") == -1).select("run_id", "source", "dataset",
                                                      F.col("failed_rows").alias("total_rows"))
    name_of = F.create_map(*[x for c in chosen for x in (F.lit(c.spec_id), F.lit(c.check_name))])
    rate_of = F.create_map(*[x for c in chosen for x in (F.lit(c.spec_id), F.lit(float(c.max_rate)))])
    results = (per.filter(F.col("spec_id") != -1).join(totals, ["run_id", "source", "dataset"])
               .withColumn("observed", safe_rate(F.col("failed_rows"), F.col("total_rows")))
               .filter(F.col("observed") > F.element_at(rate_of, F.col("spec_id"))))
    w = Window.partitionBy("run_id", "source", "spec_id").orderBy("key")
    top = (g.filter((F.col("spec_id") != -1) & F.col("key").isNotNull())
           .select("run_id", "source", "spec_id", "key")
           .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
           .groupBy("run_id", "source", "spec_id").agg(F.array_sort(F.collect_list("key")).alias("examples")))
    return (results.join(top, ["run_id", "source", "spec_id"], "left")
            .select("run_id", "source", "dataset", F.element_at(name_of, F.col("spec_id")).alias("check_name"),
                    F.col("failed_rows").cast("bigint"),
                    F.coalesce(F.col("examples"), F.array().cast("array<bigint>")).alias("examples")))
