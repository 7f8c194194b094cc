"""Locating the tracker tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 13 reported run columns, in file order, with their declared types.
RUN_FIELDS = [
    ("run_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("model_name", T.StringType()),
    ("framework", T.StringType()),
    ("dataset_size", T.IntegerType()),
    ("training_hours", T.DoubleType()),
    ("gpu_memory_gb", T.IntegerType()),
    ("accuracy", T.DoubleType()),
    ("loss", T.DoubleType()),
    ("num_epochs", T.IntegerType()),
    ("learning_rate", T.DoubleType()),
    ("batch_size", T.IntegerType()),
    ("cost_usd", T.DoubleType()),
]
RUN_COLUMNS = [name for name, _ in RUN_FIELDS]
RUN_SCHEMA = T.StructType([T.StructField(name, typ, True) for name, typ in RUN_FIELDS])
RUN_HEADER = ",".join(RUN_COLUMNS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one tracker table (Parquet) from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def training_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_runs")


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_metrics")


def run_epochs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_epochs")


def run_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_upload_lines")


def model_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def run_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_reviews")
