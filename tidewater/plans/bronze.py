"""Bronze jobs: flatten landed pages into typed tables and describe the envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.inputs import Inputs
from tidewater.session import checkpoint_root
from tidewater.sources import responses as R
from tidewater.sources.envelopes import bronze_of, misfit_fields, parse_envelopes


def _bronze(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return bronze_of(inp.wide([dataset]), inp.spec(dataset))


def bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart records of the latest successful response of each page, typed as declared."""
    return _bronze(spark, tables_dir, "orders")


def bronze_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product records of the latest successful response of each page, typed as declared."""
    return _bronze(spark, tables_dir, "products")


def bronze_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User records of the latest successful response of each page, typed as declared."""
    return _bronze(spark, tables_dir, "users")


def json_scan_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging fields and record count of every distinct successful response.

    Bodies are parsed where they are read; only the narrow result is
    deduplicated by response_id, so no body crosses a shuffle.
    """
    inp = Inputs(spark, tables_dir)
    parsed = parse_envelopes(R.successful(inp.responses), inp.specs)
    return (parsed.select("response_id", "run_id", "source", "dataset", "page", "parsed",
                          "total", "skip", "limit", F.size("records").cast("bigint").alias("records"))
            .withColumn("records", F.when(F.col("records") >= 0, F.col("records")))
            .dropDuplicates(["response_id"]))


def flatten_by_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and declared field, typed by the spec, in long form.

    New datasets need only a dataset_specs row: the field list drives the
    unpivot of the typed bronze frame, so no code names a column.
    """
    inp = Inputs(spark, tables_dir)
    specs = inp.specs
    entries = None
    for s in specs:
        arr = F.array(*[
            F.struct(F.lit(f.column_name).alias("column_name"),
                     (F.col(f.column_name) if f.data_type == "string" else F.lit(None)).cast("string").alias("_s"),
                     (F.col(f.column_name) if f.data_type != "string" else F.lit(None)).cast("double")
                     .alias("num_value"))
            for f in s.fields])
        entries = F.when(F.col("dataset") == s.dataset, arr) if entries is None \
            else entries.when(F.col("dataset") == s.dataset, arr)
    out = inp.wide().select("run_id", "source", "dataset", "page", F.col("pos").cast("int").alias("pos"),
                            F.inline(entries))
    return out.select("run_id", "source", "dataset", "page", "pos", "column_name",
                      (F.col("_s").isNull() & F.col("num_value").isNull()).alias("is_null"),
                      "num_value", F.col("_s").alias("str_value"))


def corrupt_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses that cannot be used as landed: unparsable or mistyped.

    A body that is not valid JSON is 'unparsable'; a parsed body with a record
    field whose JSON value does not fit its declared type is 'bad_value',
    listing the affected columns.
    """
    inp = Inputs(spark, tables_dir)
    specs = inp.specs
    parsed = parse_envelopes(R.successful(inp.responses), specs)
    records = parsed.select("response_id", "run_id", "source", "dataset", "page", "parsed",
                            F.explode_outer("records").alias("rec"))
    per_rec = records.select("response_id", "run_id", "source", "dataset", "page", "parsed",
                             F.coalesce(misfit_fields(specs), F.array().cast("array<string>")).alias("bad"))
    per_resp = (per_rec.groupBy("response_id", "run_id", "source", "dataset", "page", "parsed")
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("bad")))).alias("bad_fields")))
    return (per_resp
            .filter(~F.col("parsed") | (F.size("bad_fields") > 0))
            .select("response_id", "run_id", "source", "dataset", "page",
                    F.when(F.col("parsed"), F.lit("bad_value")).otherwise(F.lit("unparsable")).alias("reason"),
                    F.when(F.col("parsed"), F.col("bad_fields"))
                    .otherwise(F.array().cast("array<string>")).alias("bad_fields")))


def _kind_of(v):
    """JSON kind of a VARIANT leaf as a reader inferring a schema would name it."""
    k = F.schema_of_variant(v)
    # Whole numbers that fit are BIGINT, so a decimal without places is a fraction such as 10.0, or too large.
    large = F.abs(F.try_variant_get(v, "$", "decimal(38,0)")) > F.lit(2**63 - 1)
    return (F.when(F.is_variant_null(v), "null")
            .when(k == "BIGINT", "bigint")
            .when(k.startswith("DECIMAL") & k.endswith(",0)") & large, "bigint")
            .when(k.isin("DOUBLE", "FLOAT") | k.startswith("DECIMAL"), "double")
            .when(k == "BOOLEAN", "boolean")
            .when(k.startswith("ARRAY"), "array")
            .when(k.startswith("OBJECT"), "struct")
            .otherwise("string"))


def _last_entries(record):
    """The entries of a record read as a map; of a repeated key the last one counts, as in any other reader."""
    keys = F.map_keys(record)
    last = F.filter(F.map_entries(record), lambda e, i: F.size(keys) - F.array_position(F.reverse(keys), e["key"]) == i)
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_entries(record)).otherwise(last)


def inferred_fields(responses: DataFrame, specs) -> DataFrame:
    """(run_id, source, dataset, field, inferred_type, present, nulls) from every record key.

    Records are parsed as maps so every key is seen.  Where a body is read,
    each record is reduced to its (field, JSON kind) pairs; only those cross
    the shuffle that picks each page's latest successful response.  Kinds
    are then counted per field in one keyed aggregation and widened:
    integers and fractions give double, any string or other conflict gives
    string.
    """
    from pyspark.sql import Window
    parsed = parse_envelopes(R.successful(responses), specs, records_as_maps=True)
    kinds = F.transform(F.filter(F.col("records"), lambda r: r.isNotNull()),
                        lambda r: F.transform(_last_entries(r), lambda e: F.struct(
                            e["key"].alias("field"), _kind_of(e["value"]).alias("kind"))))
    slim = parsed.select(*R.PAGE_KEY, "response_id", "requested_at", kinds.alias("_k"))
    w = Window.partitionBy(*R.PAGE_KEY).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    chosen = slim.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    entries = (chosen.select("run_id", "source", "dataset", F.explode(F.flatten("_k")).alias("e"))
               .select("run_id", "source", "dataset", "e.field", "e.kind"))
    names = ["bigint", "double", "boolean", "array", "struct", "string"]
    g = entries.groupBy("run_id", "source", "dataset", "field").agg(
        F.count("*").cast("bigint").alias("present"),
        F.count_if(F.col("kind") == "null").cast("bigint").alias("nulls"),
        *[F.count_if(F.col("kind") == n).alias(f"_{n}") for n in names])
    has = {n: F.col(f"_{n}") > 0 for n in names}
    n_kinds = sum(F.when(has[n], 1).otherwise(0) for n in names)
    inferred = (F.when(n_kinds == 0, "null")
                .when(has["string"], "string")
                .when(n_kinds == 1, F.coalesce(*[F.when(has[n], F.lit(n)) for n in names]))
                .when((n_kinds == 2) & has["bigint"] & has["double"], "double")
                .otherwise("string"))
    return g.select("run_id", "source", "dataset", "field", inferred.alias("inferred_type"), "present", "nulls")


def infer_record_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type a schema-inferring reader would give each top-level record field, per run."""
    inp = Inputs(spark, tables_dir)
    return inferred_fields(inp.responses, inp.specs)


def drift(inferred: DataFrame) -> DataFrame:
    """Fields added, removed or retyped since the previous run of each source and dataset.

    The previous run comes from ``lag`` over the distinct runs of a series
    (one row per run); field sets are then matched by a full outer join.
    """
    from pyspark.sql import Window
    runs = inferred.select("source", "dataset", "run_id").distinct()
    w = Window.partitionBy("source", "dataset").orderBy("run_id")
    pairs = runs.withColumn("prev_run", F.lag("run_id").over(w)).filter(F.col("prev_run").isNotNull())
    cur = inferred.join(pairs, ["source", "dataset", "run_id"]) \
        .select("source", "dataset", "run_id", "field", F.col("inferred_type").alias("new_type"))
    prev = (inferred.withColumnRenamed("run_id", "prev_run")
            .join(pairs, ["source", "dataset", "prev_run"])
            .select("source", "dataset", "run_id", "field", F.col("inferred_type").alias("old_type")))
    both = cur.join(prev, ["source", "dataset", "run_id", "field"], "full_outer")
    change = (F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed")
              .when(F.col("old_type") != F.col("new_type"), "type_changed"))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("run_id", "source", "dataset", "field", "change", "old_type", "new_type"))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fields whose inferred type changed, appeared or disappeared since the previous run."""
    inp = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    return drift(inferred_fields(inp.responses, inp.specs).checkpoint())  # few rows, read three times
