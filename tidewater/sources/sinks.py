"""Writing tables partitioned by run so that a rerun replaces only its own run.

``write_runs`` overwrites, in one job, exactly the run partitions present in
the frame (dynamic partition overwrite); other runs stay as they were.  Told
which runs and sources the frame covers, it also keeps the other sources of
those runs and empties what has no rows any more.
``replace_run`` rewrites one run's folder, and an empty frame leaves that run
empty, which dynamic overwrite alone cannot express.  Reads take a declared
schema so that ``run_id`` stays a string rather than an inferred date.
"""

from __future__ import annotations

from typing import Optional
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import work_dir

def write_runs(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ("run_id",),
               single_file: bool = False, covers: Optional[DataFrame] = None, compression: Optional[str] = None,
               arranged: bool = False) -> None:
    """Overwrite the run partitions present in ``df`` under ``path``; keep the others.

    ``covers`` lists the (run_id, source) pairs that ``df`` holds all rows of.
    With it exactly these pairs are replaced: rows of other sources in the
    same runs are carried over, and a pair without rows in ``df`` has none
    afterwards.

    The rows are rebalanced on the partition columns first: without it every
    task writes a file into every run it holds, which at scale means
    millions of small files; with it adaptive execution sizes the output
    tasks and splits a large run over several of them.  Rows read from a table
    with the same partitions are ``arranged`` already: a file there gives at
    most one here.  They are written where they are, unless rows are carried over.

    ``compression`` is a codec of the format, by default the format's own.
    """
    before = set()
    if covers is not None and path_exists(df.sparkSession, path):
        run_ids = {r["run_id"] for r in covers.select("run_id").distinct().collect()}
        written = read_runs(df.sparkSession, path, df.schema, fmt, list(run_ids))
        before = {f for f in written.inputFiles() if _run_of(f) in run_ids}
        if before:
            df = df.unionByName(written.join(covers, ["run_id", "source"], "left_anti").select(*df.columns))
    out = df.coalesce(1) if single_file else df if arranged and not before else df.hint("rebalance", *partition_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**codec(compression))
     .partitionBy(*partition_by).format(fmt).save(path))
    if before:
        # a partition that still has its old files got no rows, so nothing is left of it
        kept = before & set(read_runs(df.sparkSession, path, df.schema, fmt).inputFiles())
        rows = df.drop(*partition_by)
        for file in {f.rsplit("/", 1)[0]: f for f in kept}.values():
            if not df.sparkSession.read.schema(rows.schema).format(fmt).load(partition_folder(file)).isEmpty():
                empty_partition(rows, file, fmt)


def _run_of(file: str) -> str:
    """The run that a listed file belongs to: Spark escapes a folder's value, and a listing the whole path."""
    return unquote(unquote(file.rsplit("/run_id=", 1)[-1].split("/", 1)[0]))


def codec(compression: Optional[str]) -> dict[str, str]:
    """The write option that sets a codec, if one is named."""
    return {"compression": compression} if compression else {}


def partition_files(written: DataFrame, partition_by: tuple[str, ...]) -> dict[tuple, str]:
    """One file of each partition that has rows; a rewritten partition has new file names."""
    files = written.groupBy(*partition_by).agg(F.min("_metadata.file_path").alias("file")).collect()
    return {tuple(r[c] for c in partition_by): r["file"] for r in files}


def partition_folder(file: str) -> str:
    """The folder of a file as listings and ``_metadata.file_path`` name it."""
    return unquote(file.rsplit("/", 1)[0])


def empty_partition(df: DataFrame, file: str, fmt: str = "parquet") -> None:
    """Leave the partition that ``file`` lies in without rows; ``df`` has the table's columns but those it is partitioned by."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").format(fmt).save(partition_folder(file))


def replace_run(df: DataFrame, path: str, run_id: str, fmt: str = "parquet",
                partition_column: str = "run_id", single_file: bool = False) -> None:
    """Replace one run's folder ``<path>/<partition_column>=<run_id>`` with ``df``'s rows of that run."""
    rows = df.filter(F.col(partition_column) == run_id).drop(partition_column)
    rows = rows.coalesce(1) if single_file else rows.hint("rebalance")
    rows.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{partition_column}={run_id}")


def read_runs(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
              run_ids: Optional[list[str]] = None) -> DataFrame:
    """Read a run-partitioned table back with its declared schema (partition pruning on run_ids)."""
    df = spark.read.schema(schema).format(fmt).option("basePath", path).load(path)
    if run_ids is not None:
        df = df.filter(F.col("run_id").isin(run_ids))
    return df


def covered_rows(written: DataFrame, covers: DataFrame) -> DataFrame:
    """The rows of the runs and sources in ``covers``; other run partitions are not read."""
    run_ids = [r["run_id"] for r in covers.select("run_id").distinct().collect()]
    return written.filter(F.col("run_id").isin(run_ids)).join(covers, ["run_id", "source"], "left_semi")


def written_runs(df: DataFrame, path: str, covers: DataFrame, **options) -> DataFrame:
    """Write a table by run, replacing what it ``covers`` (see ``write_runs``), and read these rows back."""
    write_runs(df, path, covers=covers, **options)
    if not path_exists(df.sparkSession, path):  # no rows, and none written before
        return df.sparkSession.createDataFrame([], df.schema)
    return covered_rows(read_runs(df.sparkSession, path, df.schema, options.get("fmt", "parquet")), covers).select(*df.columns)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``, sorted; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return sorted(f.getPath().getName() for f in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Save a small table in a new folder and read it back.

    Its size is then known, so a join with a large table sends the small one
    to all tasks and leaves the large one's rows, such as whole documents, where they are.
    """
    path = work_dir(df.sparkSession, name)
    df.coalesce(1).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_runs(spark: SparkSession, path: str) -> list[str]:
    """The run ids that a table partitioned by run has a folder for, ascending."""
    return sorted(unquote(n.split("=", 1)[1]) for n in child_names(spark, path) if n.startswith("run_id="))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_runs_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Like ``read_runs``, but a table that was never written reads as an empty frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_runs(spark, path, schema, fmt).select(*schema.fieldNames())


def read_text_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` as one row (path, text): loose summaries or reports written as text."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
