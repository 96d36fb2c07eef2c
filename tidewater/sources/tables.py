"""Reading the input tables of a deployment from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.specs import CheckSpec, DatasetSpec, check_specs_from, dataset_specs_from


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log: one row per HTTP attempt, with the response body."""
    return read_table(spark, tables_dir, "api_responses")


def dataset_specs(spark: SparkSession, tables_dir: str) -> list[DatasetSpec]:
    return dataset_specs_from(read_table(spark, tables_dir, "dataset_specs"))


def check_specs(spark: SparkSession, tables_dir: str) -> list[CheckSpec]:
    return check_specs_from(read_table(spark, tables_dir, "check_specs"))
