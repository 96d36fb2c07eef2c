"""Parsing landed bodies as paging envelopes and flattening their records.

A body is ``{"<record path>": [records], "total": n, "skip": n, "limit": n}``.
It is parsed once with ``from_json`` against a declared schema whose leaves
are VARIANT: the reader skips undeclared keys, accepts pretty-printed text and
NaN, gives NULL for text that is not valid JSON, and keeps each leaf's JSON
type so that ``typed_value`` can reject values of the wrong type instead of
coercing them.  Everything stays inside the JVM.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import fits_type, typed_value
from tidewater.specs import DatasetSpec, Field

ENVELOPE_PAGING = ("total", "skip", "limit")
CORRUPT = "_corrupt_record"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _record_keys(specs: Iterable[DatasetSpec], extra: Optional[dict[str, list[Field]]] = None) -> list[str]:
    keys: list[str] = []
    for s in specs:
        for f in list(s.fields) + list((extra or {}).get(s.dataset, [])):
            if f.source_path not in keys:
                keys.append(f.source_path)
    return keys


def record_type(specs: list[DatasetSpec], extra: Optional[dict[str, list[Field]]] = None, records_as_maps: bool = False) -> str:
    """DDL of a record: a struct of the declared source paths of all datasets, or a map of every key."""
    if records_as_maps:
        return "map<string, variant>"
    return "struct<" + ", ".join(f"{_q(k)}: variant" for k in _record_keys(specs, extra)) + ">"


def envelope_schema(specs: list[DatasetSpec], extra: Optional[dict[str, list[Field]]] = None,
                    records_as_maps: bool = False) -> str:
    """DDL of the envelope: paging fields and one record array per record path."""
    elem = record_type(specs, extra, records_as_maps)
    paths: list[str] = []
    for s in specs:
        if s.record_path not in paths:
            paths.append(s.record_path)
    parts = [f"{p}: variant" for p in ENVELOPE_PAGING if p not in paths]
    parts += [f"{_q(p)}: array<{elem}>" for p in paths]
    return "struct<" + ", ".join(parts) + ">"


def _by_dataset(specs: list[DatasetSpec], value) -> Column:
    """CASE dataset WHEN <name> THEN value(spec) ... END."""
    expr = None
    for s in specs:
        v = value(s)
        if v is None:
            continue
        expr = F.when(F.col("dataset") == s.dataset, v) if expr is None else expr.when(F.col("dataset") == s.dataset, v)
    return expr if expr is not None else F.lit(None)


def parse_envelopes(responses: DataFrame, specs: list[DatasetSpec],
                    extra: Optional[dict[str, list[Field]]] = None,
                    records_as_maps: bool = False) -> DataFrame:
    """Add ``parsed``, ``total``, ``skip``, ``limit`` and ``records`` to each response.

    ``parsed`` is false for a body that is not valid JSON (or is NULL);
    paging fields are integers or NULL; ``records`` is the dataset's record
    array, NULL when absent or not parsed.

    A body is read as the only element of an array, so text after the JSON
    value, a second value, or none at all make it invalid; so do single quotes.
    The declared parse flags anything it cannot read in ``_corrupt_record``
    (invalid text, but also valid JSON of another shape).  Only those rare
    rows are parsed a second time, as a plain VARIANT, which is NULL exactly
    for invalid text; their paging fields and records come from that value.
    An element that is not an object is a NULL record there.
    """
    elem = record_type(specs, extra, records_as_maps)
    body = F.concat(F.lit('{"d": ['), F.col("body"), F.lit("\n]}"))
    strict = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    schema = f"struct<d: array<{envelope_schema(specs, extra, records_as_maps)}>, {CORRUPT}: string>"
    df = responses.withColumn("_doc", F.from_json(body, schema, strict | {"columnNameOfCorruptRecord": CORRUPT}))
    corrupt = F.col("_doc")[CORRUPT].isNotNull()
    loose = F.variant_get(F.when(corrupt, F.from_json(body, "variant", strict)), "$.d", "array<variant>")
    df = df.withColumn("_loose", loose).withColumn("_env", F.get(F.col("_doc.d"), F.lit(0))).withColumn("_any", F.get("_loose", F.lit(0)))
    paging = {p: F.when(corrupt, typed_value(F.try_variant_get(F.col("_any"), f"$.{p}", "variant"), "bigint"))
              .otherwise(typed_value(F.col("_env")[p], "bigint")) for p in ENVELOPE_PAGING}

    def records(s: DatasetSpec) -> Column:
        path = "$['" + s.record_path + "']"
        loosely = F.transform(F.try_variant_get(F.col("_any"), path, "array<variant>"), lambda r: F.try_variant_get(r, "$", elem))
        return F.when(corrupt, loosely).otherwise(F.col("_env")[s.record_path])

    one = F.when(corrupt, F.size("_loose") == 1).otherwise(F.size("_doc.d") == 1)
    return (df
            .withColumn("parsed", F.coalesce(one, F.lit(False)))
            .withColumn("total", F.when(F.col("parsed"), paging["total"]))
            .withColumn("skip", F.when(F.col("parsed"), paging["skip"]))
            .withColumn("limit", F.when(F.col("parsed"), paging["limit"]))
            .withColumn("records", F.when(F.col("parsed"), _by_dataset(specs, records)))
            .drop("_doc", "_env", "_loose", "_any"))


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record array element, with its 0-based ``pos`` and raw ``rec``.

    An empty or absent array gives no row; a null element gives a row whose
    ``rec`` is NULL.
    """
    keep = [c for c in parsed.columns if c not in ("records", "body")]
    # posexplode_outer + a filter on pos, rather than posexplode: the inner
    # generator makes the optimizer add a size(records) > 0 filter that
    # evaluates from_json a second time on every body.
    return (parsed.select(*keep, F.posexplode_outer("records").alias("pos", "rec"))
            .filter(F.col("pos").isNotNull()))


def column_types(specs: list[DatasetSpec], extra: Optional[dict[str, list[Field]]] = None) -> dict[str, str]:
    """Bronze column name -> type over all datasets; a name must keep one type."""
    out: dict[str, str] = {}
    for s in specs:
        for f in list(s.fields) + list((extra or {}).get(s.dataset, [])):
            if out.setdefault(f.column_name, f.data_type) != f.data_type:
                raise ValueError(f"column {f.column_name!r} has two types across datasets")
    return out


def typed_columns(specs: list[DatasetSpec], extra: Optional[dict[str, list[Field]]] = None) -> list[Column]:
    """Typed bronze columns taken from ``rec``, per dataset."""
    cols = []
    for name, dtype in column_types(specs, extra).items():
        def pick(s, name=name, dtype=dtype):
            for f in list(s.fields) + list((extra or {}).get(s.dataset, [])):
                if f.column_name == name:
                    return typed_value(F.col("rec")[f.source_path], dtype)
            return None
        cols.append(_by_dataset(specs, pick).alias(name))
    return cols


def misfit_fields(specs: list[DatasetSpec]) -> Column:
    """Array of declared column names whose JSON value has the wrong type in ``rec``."""
    def names(s: DatasetSpec):
        return F.array_compact(F.array(*[
            F.when(~fits_type(F.col("rec")[f.source_path], f.data_type), F.lit(f.column_name))
            for f in s.fields]))
    return _by_dataset(specs, names)


def wide_bronze(chosen: DataFrame, specs: list[DatasetSpec],
                extra: Optional[dict[str, list[Field]]] = None) -> DataFrame:
    """All datasets' bronze rows in one frame, keyed by dataset.

    Columns: run_id, source, dataset, page, response_id, pos and the union of
    the bronze columns (NULL where a dataset does not have that column).  One
    scan and one parse serve every dataset.
    """
    records = explode_records(parse_envelopes(chosen, specs, extra))
    return records.select("run_id", "source", "dataset", "page", "response_id", "pos",
                          *typed_columns(specs, extra))


def bronze_of(wide: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One dataset's bronze table: run_id, source and its record columns in order."""
    return wide.filter(F.col("dataset") == spec.dataset).select("run_id", "source", *spec.columns)


def typed_struct(record: Column, fields: Iterable[Field]) -> list[Column]:
    """A record's declared fields as typed, named columns."""
    return [typed_value(record[f.source_path], f.data_type).alias(f.column_name) for f in fields]


def typed_records(specs: list[DatasetSpec], extra: Optional[dict[str, list[Field]]] = None) -> Column:
    """The ``records`` array with each element reduced to its typed bronze columns.

    A null element stays a struct of NULLs, so it still gives a bronze row.
    """
    types = column_types(specs, extra)

    def one(rec):
        fields = []
        for name, dtype in types.items():
            expr = None
            for s in specs:
                for f in list(s.fields) + list((extra or {}).get(s.dataset, [])):
                    if f.column_name == name:
                        v = typed_value(rec[f.source_path], dtype)
                        expr = F.when(F.col("dataset") == s.dataset, v) if expr is None \
                            else expr.when(F.col("dataset") == s.dataset, v)
            fields.append((expr if expr is not None else F.lit(None).cast(dtype)).alias(name))
        return F.struct(*fields)
    return F.transform(F.col("records"), one)


def bronze_from_responses(responses: DataFrame, specs: list[DatasetSpec],
                          extra: Optional[dict[str, list[Field]]] = None, parts: Optional[int] = None) -> DataFrame:
    """The multi-dataset bronze frame straight from the fetch log.

    Successful bodies are parsed and typed where they are read; only the
    compact typed record arrays cross the shuffle that picks each page's
    latest successful response (``row_number() == 1``, limited per task
    before the shuffle).  A page whose chosen body is not valid JSON gives
    no rows.  ``parts`` is the number of tasks that the pages are dealt to, by
    default the session's.
    """
    from tidewater.sources.responses import successful
    parsed = parse_envelopes(successful(responses), specs, extra)
    return latest_records(parsed, typed_records(specs, extra), list(column_types(specs, extra)), parts)


def latest_records(parsed: DataFrame, typed: Column, columns: list[str], parts: Optional[int] = None) -> DataFrame:
    """One row per element of ``typed``, the typed record array of a response, for each page's latest response.

    Gives run_id, source, dataset, page, response_id, pos and the named
    fields of the elements.
    """
    from pyspark.sql import Window

    from tidewater.sources.responses import PAGE_KEY
    slim = parsed.select(*PAGE_KEY, "response_id", "requested_at", typed.alias("typed"))
    slim = slim.repartition(parts, *PAGE_KEY) if parts else slim
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    chosen = slim.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    rows = (chosen.select("run_id", "source", "dataset", "page", "response_id",
                          F.posexplode_outer("typed").alias("pos", "_r"))
            .filter(F.col("pos").isNotNull()))
    return rows.select("run_id", "source", "dataset", "page", "response_id", "pos",
                       *[F.col("_r")[c].alias(c) for c in columns])
