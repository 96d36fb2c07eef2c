"""Streaming jobs: incremental bronze, running page and missing-value counts, alert queueing.

Each job reads its input folder as a file stream and keeps a checkpoint,
so a restart resumes where it stopped without losing or repeating rows:

* Streams hold no state, so they need no limit on how late or in what order
  files arrive: each row is reduced to what it adds and appended, and exact
  copies of a landing are dropped by ``response_id``.
* Incremental bronze checks each micro-batch against the runs it touches, and
  alerts are checked against those already queued; a replayed batch
  overwrites its own folder.
* The other jobs append with Spark's exactly-once file sink and combine the
  appended rows when they are read.
* Counts leave out responses requested from 00:00 UTC of the fourth day after
  their run date on, a rule on the row itself.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.functions.values import alert_flag, is_missing, typed_value, utc_midnight
from tidewater.operators.report import alert_messages
from tidewater.plans.inputs import Inputs
from tidewater.plans.summaries import DEFAULT_RECIPIENTS
from tidewater.session import work_dir
from tidewater.sources.envelopes import explode_records, parse_envelopes, typed_columns, typed_records
from tidewater.sources.sinks import path_exists
from tidewater.specs import DatasetSpec

LATE_DAYS = 4


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a file stream (the schema is taken from the file)."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    # As a pattern, the path may name one file or a folder of part files, and files added later are found.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 100).parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


def counted_responses(stream: DataFrame) -> DataFrame:
    """Successful responses requested before their run's deadline."""
    deadline = utc_midnight(F.date_add(F.to_date("run_id"), LATE_DAYS))
    return stream.filter((F.col("http_status") == 200) & (F.col("requested_at") < deadline))


def _run(query_builder, checkpoint: str, name: str):
    q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _append(rows: DataFrame, out: str, name: str, partition_by: tuple[str, ...] = ("run_id",)) -> None:
    """Append the stream's rows under ``out/rows`` exactly once, with its checkpoint beside them."""
    _run(rows.writeStream.format("parquet").option("path", f"{out}/rows").partitionBy(*partition_by).outputMode("append"), f"{out}/_checkpoint", name)


def _appended(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out}/rows")


def run_incremental_bronze(spark: SparkSession, tables_dir: str, out: str) -> StructType:
    """Append each new response's records to the bronze tables under ``out/bronze``, once for each ``response_id``.

    Returns the schema of the appended rows, for reading them back.
    """
    specs = Inputs(spark, tables_dir).specs
    ids = {s.dataset: s.fields[[f.column_name for f in s.fields].index(s.id_column)].source_path for s in specs}

    def bronze(responses: DataFrame) -> DataFrame:
        rec_id = F.coalesce(*[F.when(F.col("dataset") == d, typed_value(F.col("rec")[path], "bigint")) for d, path in ids.items()])
        return explode_records(parse_envelopes(responses, specs)).select(
            "run_id", "source", "dataset", "page", F.col("pos").cast("int").alias("pos"), rec_id.alias("record_id"), "response_id", *typed_columns(specs))

    stream = stream_table(spark, tables_dir, "api_responses").filter(F.col("http_status") == 200)
    schema = bronze(spark.createDataFrame([], stream.schema)).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["response_id"])
        if batch_id:
            touched = [r["run_id"] for r in batch.select("run_id").distinct().collect()]  # run days
            earlier = (read_incremental_bronze(batch.sparkSession, out, StructType([*schema, StructField("batch_id", LongType())]))
                       .filter(F.col("run_id").isin(touched) & (F.col("batch_id") != batch_id)))
            new = new.join(earlier.select("response_id").distinct(), "response_id", "left_anti")
        bronze(new).write.mode("overwrite").partitionBy("dataset", "run_id").parquet(f"{out}/bronze/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(write), f"{out}/_checkpoint", "incremental_bronze")
    return schema


def read_incremental_bronze(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The appended bronze rows of all micro-batches, with their declared schema."""
    return spark.read.schema(schema).parquet(f"{out}/bronze")


def incremental_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record landed, appended by a restartable stream over the fetch log."""
    out = work_dir(spark, "incremental_bronze")
    schema = run_incremental_bronze(spark, tables_dir, out)
    return (read_incremental_bronze(spark, out, schema)
            .select("run_id", "source", "dataset", "page", "pos", "record_id", "response_id"))


def run_stream_row_counts(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Append the record count of each counted response."""
    parsed = parse_envelopes(counted_responses(stream_table(spark, tables_dir, "api_responses")), Inputs(spark, tables_dir).specs)
    _append(parsed.select("response_id", "run_id", "source", "dataset", "page", "requested_at", F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("records")),
            out, "stream_row_counts")


def read_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """Pages, records and last landing per run, source and dataset, of all responses appended so far."""
    rows = _appended(spark, out, "response_id long, run_id string, source string, dataset string, page long, requested_at timestamp, records long")
    return rows.dropDuplicates(["run_id", "response_id"]).groupBy("run_id", "source", "dataset", "page").agg(
        F.sum("records").alias("records"), F.max("requested_at").alias("requested_at")).groupBy("run_id", "source", "dataset").agg(
        F.count("*").alias("pages"), F.sum("records").alias("records"), F.max("requested_at").alias("last_landed_at"))


def stream_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, records and last landing per run, source and dataset, counted from a stream."""
    out = work_dir(spark, "stream_row_counts")
    run_stream_row_counts(spark, tables_dir, out)
    return read_row_counts(spark, out)


def run_stream_check_missing(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Append each counted response's records and missing values in each required column."""
    specs = Inputs(spark, tables_dir).specs
    parsed = parse_envelopes(counted_responses(stream_table(spark, tables_dir, "api_responses")), specs)
    typed = parsed.select("response_id", "run_id", "source", "dataset", typed_records(specs).alias("typed")).filter(F.size("typed") > 0)

    def missing(s: DatasetSpec, column: str):
        return F.size(F.filter("typed", lambda r: is_missing(r[column], s.type_of(column)))).cast("bigint")

    entries = F.coalesce(*[F.when(F.col("dataset") == s.dataset, F.array(*[F.struct(F.lit(c).alias("column_name"), missing(s, c).alias("missing")) for c in s.required_columns]))
                           for s in specs])
    _append(typed.select("response_id", "run_id", "source", "dataset", F.size("typed").cast("bigint").alias("rows"), F.inline(entries)), out, "stream_check_missing")


def stream_check_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and missing required values per run, source, dataset and column, from a stream."""
    out = work_dir(spark, "stream_check_missing")
    run_stream_check_missing(spark, tables_dir, out)
    rows = _appended(spark, out, "response_id long, run_id string, source string, dataset string, rows long, column_name string, missing long")
    return rows.dropDuplicates(["run_id", "response_id", "column_name"]).groupBy("run_id", "source", "dataset", "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"))


def run_stream_alerts(spark: SparkSession, tables_dir: str, out: str, recipients: Optional[list[str]] = None) -> None:
    """Queue one message per run and source as soon as a summary carries the issue tag.

    ``out/outbox`` gets a run's message once, however many of its summaries
    arrive later, and a restart repeats none: each micro-batch leaves out what
    earlier ones queued and overwrites its own folder if it is run again.
    ``out/rows`` keeps all flagged summaries.
    """
    flagged = stream_table(spark, tables_dir, "run_summaries").filter(alert_flag(F.col("summary")))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("run_id", "source", "created_at", "summary_id", "summary")
        rows.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        messages = _messages(rows, recipients)
        if path_exists(batch.sparkSession, f"{out}/outbox"):
            schema = StructType([*messages.schema, StructField("batch_id", LongType())])
            queued = batch.sparkSession.read.schema(schema).parquet(f"{out}/outbox").filter(F.col("batch_id") != batch_id)
            messages = messages.join(queued.select("run_id", "source"), ["run_id", "source"], "left_anti")
        messages.write.mode("overwrite").parquet(f"{out}/outbox/batch_id={batch_id}")

    _run(flagged.writeStream.foreachBatch(write), f"{out}/_checkpoint", "stream_alerts")


def read_alerts(spark: SparkSession, out: str, recipients: Optional[list[str]] = None) -> DataFrame:
    """One message per run and source, of its earliest summary with the tag, whatever order they arrived in."""
    return _messages(_appended(spark, out, "run_id string, source string, created_at timestamp, summary_id long, summary string"), recipients)


def _messages(rows: DataFrame, recipients: Optional[list[str]]) -> DataFrame:
    first = (rows.groupBy("run_id", "source").agg(F.min(F.struct("created_at", "summary_id", "summary")).alias("s"))
             .select("run_id", "source", "s.summary_id", "s.summary"))
    messages = alert_messages(first, list(recipients or DEFAULT_RECIPIENTS))
    return messages.join(first.select("run_id", "source", "summary_id"), ["run_id", "source"]).select(
        "run_id", "source", "summary_id", "recipients", "subject", "html_content")


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert outbox built from a stream of summaries: one message per run and source."""
    out = work_dir(spark, "stream_alerts")
    run_stream_alerts(spark, tables_dir, out)
    return read_alerts(spark, out)
