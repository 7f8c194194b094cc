"""Feeds whose files land out of order give the rows of an ordered feed; every run gets a score."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runlens.functions.columns import model_key
from runlens.operators.versions import current_runs
from runlens.plans import quality
from runlens.session import run_folder
from runlens.sources.tables import run_metrics, training_runs
from runlens.streaming import jobs


def landed(df, order: str, spark, job: str) -> str:
    """The table in four files by time, the latest first."""
    base = run_folder(spark, job)
    parts = df.withColumn("_part", F.ntile(4).over(Window.orderBy(F.col(order).desc())))
    for part in range(1, 5):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{base}/feed")
    return base


def test_rule_alerts_of_late_files(spark, sf0001):
    runs = training_runs(spark, sf0001)
    base = landed(runs, "ingested_at", spark, "late_rule_alerts")
    jobs.rule_alerts(spark, f"{base}/feed", f"{base}/sink", f"{base}/checkpoint", runs.schema)
    checks = jobs.rule_checks()
    broken = runs.where(F.coalesce(F.array_contains(F.array(*checks.values()), True), F.lit(False)))
    want = {(r.run_id, r.ingested_at) for r in broken.select("run_id", "ingested_at").distinct().collect()}
    got = [(r.run_id, r.ingested_at) for r in jobs.read_rows(spark, f"{base}/sink", jobs.RULE_ALERTS).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_metric_events_of_late_files(spark, sf0001):
    events = run_metrics(spark, sf0001)
    base = landed(events, "received_at", spark, "late_events")
    jobs.ingest_metric_events(spark, f"{base}/feed", f"{base}/sink", f"{base}/checkpoint", events.schema)
    got = jobs.read_rows(spark, f"{base}/sink", events.schema)
    assert got.count() == events.select("metric_id").distinct().count() == got.select("metric_id").distinct().count()


def test_a_replayed_feed_adds_no_row(spark, sf0001):
    runs = training_runs(spark, sf0001)
    base = landed(runs, "ingested_at", spark, "replayed_reports")
    for attempt in ("first", "second"):  # a lost checkpoint replays every batch
        jobs.rule_alerts(spark, f"{base}/feed", f"{base}/sink", f"{base}/{attempt}", runs.schema)
        stored = spark.read.parquet(f"{base}/sink")
        assert stored.count() == stored.select("run_id", "ingested_at").distinct().count() > 0
    assert stored.select(F.countDistinct("batch_id")).first()[0] <= 4


EVENTS = "metric_id long, run_id string, metric_name string, value double, logged_at timestamp_ntz, received_at timestamp_ntz"


def test_windows_are_emitted_once_and_corrected_by_late_files(spark):
    base, start = run_folder(spark, "emitted_windows"), dt.datetime(2024, 3, 1)
    hourly = [(i, "r", "loss", float(i), start + dt.timedelta(minutes=40 * i), start + dt.timedelta(minutes=40 * i + 20 * (i % 70)))
              for i in range(150)]
    held_back = [e for e in hourly if e[0] in (10, 11)]
    arrived = sorted((e for e in hourly if e not in held_back), key=lambda e: e[5])

    def land_and_run(events):
        spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        schema = spark.read.parquet(f"{base}/feed").schema
        jobs.windowed_metric_stats_stream(spark, f"{base}/feed", f"{base}/windows", f"{base}/late", f"{base}/checkpoint", schema)
        return [tuple(r) for r in spark.read.parquet(f"{base}/windows/emitted").select("window_start", "events", "mean_value").collect()]

    def windows(events, until=dt.datetime.max):
        found = {}
        for e in events:
            if e[4] < until:
                found.setdefault(e[4].replace(minute=0), []).append(e[3])
        return {(hour, len(v), sum(v) / len(v)) for hour, v in found.items()}

    for part in (arrived[:60], arrived[60:61], arrived[61:]):
        emitted = land_and_run(part)
        so_far = arrived[: arrived.index(part[-1]) + 1]
        until = so_far[-1][5].replace(minute=0) - dt.timedelta(hours=24)
        assert len(emitted) == len(set(emitted)) and set(emitted) == windows(so_far, until)
    corrected = land_and_run(held_back + arrived[:5])
    changed = windows(hourly, until) - windows(arrived, until)
    assert changed and sorted(corrected) == sorted([*emitted, *changed])
    final = jobs.read_windows(spark, f"{base}/windows", final_only=True)
    assert {(r.window_start, r.events, r.mean_value) for r in final.collect()} == windows(hourly, until)
    everything = jobs.read_windows(spark, f"{base}/windows").collect()
    assert {(r.window_start, r.events, r.mean_value) for r in everything} == windows(hourly) and len(everything) == len(windows(hourly))


def test_windows_of_late_files(spark, sf0001):
    events = run_metrics(spark, sf0001)
    base = landed(events, "received_at", spark, "late_windows")
    jobs.windowed_metric_stats_stream(spark, f"{base}/feed", f"{base}/windows", f"{base}/late", f"{base}/checkpoint", events.schema)
    want = events.where(jobs.on_time()).select("metric_id").distinct().count()
    assert jobs.read_windows(spark, f"{base}/windows").agg(F.sum("events")).first()[0] == want > 0


def test_drift_alerts_of_late_files(spark, sf0001):
    runs = training_runs(spark, sf0001)
    base = landed(runs, "ingested_at", spark, "late_drift")
    jobs.drift_alerts_stream(spark, f"{base}/feed", f"{base}/sink", f"{base}/checkpoint", runs.schema)
    series = Window.partitionBy("model").orderBy("ingested_at", "run_id")
    kept = (runs.where("status = 'completed'").dropDuplicates(["run_id", "ingested_at"])
            .select("run_id", "ingested_at", model_key("model_name").alias("model"), F.nanvl("accuracy", F.lit(None)).alias("accuracy"))
            .withColumn("previous", F.lag("accuracy").over(series)).where("abs(accuracy - previous) > 0.1"))
    want = {tuple(r) for r in kept.select("run_id", "ingested_at", "previous").collect()}
    got = jobs.read_drift_alerts(spark, f"{base}/sink").select("run_id", "ingested_at", "prev_accuracy").collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_names_lose_all_white_space_and_keep_one_kind_of_dash(spark):
    names = spark.createDataFrame([("\t bert−base  ",), ("BERT‑base\n",), (None,)], "name string")
    got = names.select(model_key("name").alias("key"), quality.normalized_name(F.col("name")).alias("name")).collect()
    assert [r.name for r in got] == ["bert-base", "bert-base", None] and [r.key for r in got] == ["bert−base", "bert‑base", None]


REPORTS = ("run_id string, timestamp string, model_name string, framework string, dataset_size int, training_hours double, "
           "gpu_memory_gb int, accuracy double, loss double, num_epochs int, learning_rate double, batch_size int, cost_usd double, "
           "status string, ingested_at timestamp_ntz")
FOUR_FILES = {
    "score_batches": lambda spark, runs, base: jobs.score_batches(
        spark, f"{base}/feed", jobs.store_score_stats(runs, f"{base}/stats"), f"{base}/sink", f"{base}/checkpoint", runs.schema, 4),
    "drift_alerts_stream": lambda spark, runs, base: jobs.drift_alerts_stream(
        spark, f"{base}/feed", f"{base}/sink", f"{base}/checkpoint", runs.schema, 4),
    "rule_alerts": lambda spark, runs, base: jobs.rule_alerts(
        spark, f"{base}/feed", f"{base}/sink", f"{base}/checkpoint", runs.schema, 4),
    "upsert_runs": lambda spark, runs, base: jobs.upsert_runs(
        spark, f"{base}/feed", f"{base}/sink", f"{base}/checkpoint", runs.schema, 4),
    "zscore_alerts": lambda spark, runs, base: jobs.zscore_alerts(
        spark, f"{base}/feed", jobs.store_baseline(runs, "2024-03-03", f"{base}/baseline"), "2024-03-03", f"{base}/sink",
        f"{base}/checkpoint", runs.schema, 4),
}


@pytest.mark.parametrize("job", FOUR_FILES)
def test_a_batch_takes_the_files_asked_for(spark, job):
    base, start = run_folder(spark, "files_per_batch"), dt.datetime(2024, 3, 1)
    rows = [(f"r{i}", None, "m", "f", 5000, 2.0 + i % 3, 16, i % 2 / 2, 0.5, 3, 0.1, 32, 9e6 if i == 79 else 10.0 + i % 5, "completed",
             start + dt.timedelta(hours=i)) for i in range(80)]
    runs = spark.createDataFrame(rows, REPORTS)
    runs.repartition(8).write.parquet(f"{base}/feed")
    FOUR_FILES[job](spark, runs, base)
    stored = spark.read.parquet(f"{base}/sink")
    whole = job in ("score_batches", "drift_alerts_stream", "upsert_runs")
    assert stored.count() == (80 if whole else 1)
    batches = spark.read.text(f"{base}/checkpoint/commits").select(F.input_file_name()).distinct()
    assert batches.count() == 2
