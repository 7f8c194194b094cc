"""Pick one row per key: the latest version, or one copy of exact repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str] | str, order: list[Column]) -> DataFrame:
    """Keep, per ``key``, the row that sorts first under ``order`` (give descending columns).

    Written as ``row_number() = 1``, which Spark plans with a partial WindowGroupLimit before the
    shuffle: each map task forwards at most one row per key, so repeated versions and exact copies
    are dropped map-side and the shuffle carries roughly one row per key and input partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_runs(runs: DataFrame) -> DataFrame:
    """Latest version of every run: per ``run_id`` the row with the greatest ``ingested_at``.

    Rows equal in (run_id, ingested_at) are identical copies, so the pick is unique.
    """
    return latest_per_key(runs, "run_id", [F.col("ingested_at").desc()])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event; repeated deliveries are identical in every column.

    ``distinct()`` plans as a hash aggregate keyed on all columns, combined map-side, instead of
    the sort-based ``first()`` aggregate that ``dropDuplicates(key)`` needs for string columns.
    NaN values compare equal here, so copies holding NaN collapse too.
    """
    return events.distinct()
