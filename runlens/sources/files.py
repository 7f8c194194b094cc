"""Delimited-text and JSON-lines sources and sinks, plus result storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Writer and reader settings that keep text exactly as stored: no trimming of outer white space,
# RFC-style doubled quotes, NULL as an empty field and the empty string as "".
CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-delimited files with one header line each into a new folder."""
    df.write.options(**CSV_TEXT_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of delimited files with a header: declared schema, or inferred when None."""
    reader = spark.read.options(**CSV_TEXT_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line in a new folder; NULL fields omitted; timestamps as ISO text with microseconds."""
    (df.write.option("timestampNTZFormat", NTZ_FORMAT)
     .option("timestampFormat", NTZ_FORMAT).json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines with a declared schema (or inferred when None)."""
    reader = spark.read.option("timestampNTZFormat", NTZ_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def save_result(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Store a query result in the new folder ``root/name`` and return it."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.format(fmt).save(path)
    return path
