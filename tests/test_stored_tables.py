"""Tables that a rerun replaces, and the batch report when a part of it fails."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from runlens.plans import outliers, storage
from runlens.sources.tables import RUN_COLUMNS


def runs_in(spark, folder, rows):
    """A folder with a small runs table; rows give run_id, timestamp, model_name and cost_usd."""
    typed = spark.createDataFrame(rows, "run_id string, timestamp string, model_name string, cost_usd double")
    types = {"dataset_size": "int", "gpu_memory_gb": "int", "num_epochs": "int", "batch_size": "int", "framework": "string"}
    others = [F.lit(None).cast(types.get(c, "double")).alias(c) for c in RUN_COLUMNS if c not in typed.columns]
    (typed.select("*", *others, F.lit("completed").alias("status"), F.lit("2024-01-01").cast("timestamp_ntz").alias("ingested_at"))
     .write.parquet(f"{folder}/training_runs.parquet"))
    return str(folder)


@pytest.fixture
def two_months(spark, tmp_path):
    first = runs_in(spark, tmp_path / "first", [("a", "2024-01-05 10:00:00", "bert's, \"big\"/x=1 %20+é", 1.0), ("b", "2024-02-05 10:00:00", "gpt", 2.0),
                                                ("c", None, None, 3.0), ("d", "2024-02-06 10:00:00", "gpt", 4.0)])
    second = runs_in(spark, tmp_path / "second", [("b", "2024-02-05 10:00:00", "gpt", 9.0)])
    return first, second


def test_a_rerun_replaces_only_the_partitions_it_writes(spark, two_months):
    table = "partitions_under_test"
    first, second = two_months
    report = storage.write_runs_partitioned(spark, first, table=table)
    shown = spark.table(f"{storage.DATABASE}.{table}").select("run_id", "cost_usd", "start_month")
    assert {tuple(r) for r in shown.collect()} == {("a", 1.0, "2024-01"), ("b", 2.0, "2024-02"), ("c", 3.0, "unknown"), ("d", 4.0, "2024-02")}
    again = storage.write_runs_partitioned(spark, second, table=table)
    assert [tuple(r) for r in again.collect()] == [("2024-02", "gpt", 1)]
    shown = spark.table(f"{storage.DATABASE}.{table}").select("run_id", "cost_usd")
    assert sorted(tuple(r) for r in shown.collect()) == [("a", 1.0), ("b", 9.0), ("c", 3.0)]
    assert report.agg(F.sum("rows")).first()[0] == 4  # the files of the first run are still there
    spark.sql(f"DROP TABLE {storage.DATABASE}.{table}")


@pytest.mark.parametrize("job", [storage.csv_round_trip, storage.register_runs_table])
def test_a_rerun_replaces_the_rows_of_a_csv_table(spark, two_months, job):
    table = "rows_under_test"
    for folder, want in zip(two_months, (["a", "b", "c", "d"], ["b"])):
        job(spark, folder, table=table)
        stored = spark.table(f"{storage.DATABASE}.{table}")
        assert sorted(r.run_id for r in stored.collect()) == want and stored.columns == RUN_COLUMNS
    spark.sql(f"DROP TABLE {storage.DATABASE}.{table}")


def test_failing_statistics_fail_only_their_analyses(spark, sf0001, monkeypatch, caplog):
    def broken(runs):
        raise ValueError("no statistics today")

    monkeypatch.setattr(outliers, "shared_stats", broken)
    with caplog.at_level(logging.ERROR, logger=storage.log.name):
        got = {r.analysis: (r.status, r.row_count) for r in storage.outlier_report_batch(spark, sf0001).collect()}
    assert got["profile"] == ("succeeded", 4) and got["drift"][0] == "succeeded"
    assert {got[name] for name in ("zscore", "iqr", "percentile", "combined")} == {("failed", None)}
    assert "no statistics today" in caplog.text
