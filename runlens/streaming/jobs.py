"""Structured Streaming jobs over landed feeds of run reports and metric events.

A feed is a folder that producers keep adding Parquet files to, in arrival order; each job reads it
with ``readStream`` (a bounded number of files per micro-batch) and keeps its progress in a
checkpoint folder, so a stopped job resumes exactly where it left off. ``run_to_end`` drives a
query with ``availableNow``: it consumes what has landed and stops, which is how a scheduler would
run these jobs; a long-running deployment would use a processing-time trigger instead.

Sinks are logs by month of arrival. A micro-batch appends the rows that are not stored yet, so
neither a repeated delivery nor a batch replayed after a failure adds a row, however late it lands,
and no stored file is ever replaced. Tables of latest versions are merged on read. Each batch
therefore costs work in proportion to the time that its rows span, never to the size of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.columns import (finite_or_null, hours_between, metric_key, micros_to_ntz, model_key, month_start, nan_to_null,
                                       ntz_micros)
from runlens.functions.shipping import ship_by_value
from runlens.operators.detect import stat_literal_map, zscore
from runlens.operators.quantiles import metric_summary, wide_stats
from runlens.operators.score import first_cause, score
from runlens.operators.series import with_preceding
from runlens.operators.versions import current_runs, latest_per_key
from runlens.plans.outliers import PROFILE_METRICS, cause_rules, clean_values, metric_exprs, score_conditions
from runlens.session import materialize

ship_by_value(__name__)

FILES_PER_BATCH = 1


def read_feed(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_to_end(writer) -> None:
    """Start a configured ``writeStream``, consume everything that has landed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ntz(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("arrival_month", T.DateType())])


def append_stream(rows: DataFrame, sink: str, key: list[str], arrived: str, checkpoint: str,
                  prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Append ``prepare(batch)`` of each micro-batch to the log ``sink``, one row per ``key``.

    Repeated deliveries carry the same ``arrived`` time, so a batch is compared only with stored rows
    that arrived in the time it spans: other months are pruned, other files skipped by their statistics.
    """
    spark = rows.sparkSession
    schema = T.StructType(prepare(rows).schema.fields)
    spark.createDataFrame([], log_schema(schema)).write.mode("ignore").partitionBy("arrival_month").parquet(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = (prepare(batch).dropDuplicates(key)
               .withColumns({"batch_id": F.lit(batch_id).cast("long"), "arrival_month": month_start(arrived)}))
        same_time = F.col(arrived).isNull() & F.col("arrival_month").isNull()
        first, last = batch.agg(F.min(arrived), F.max(arrived)).first()
        if first is not None:
            months = F.col("arrival_month").between(first.date().replace(day=1), last.date())
            same_time = same_time | (months & F.col(arrived).between(ntz(first), ntz(last)))
        stored = read_log(session, sink, schema).where(same_time).select(*[F.col(k).alias(f"stored_{k}") for k in key])
        new = new.join(stored, reduce(and_, [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in key]), "left_anti")
        new.write.mode("append").partitionBy("arrival_month").parquet(sink)

    run_to_end(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_log(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows of a log with the batch that stored each and its month of arrival."""
    return spark.read.schema(log_schema(schema)).parquet(sink)


def read_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    return read_log(spark, sink, schema).select(*schema.names)


# ---------------------------------------------------------------- metric event ingest

def ingest_metric_events(spark: SparkSession, feed: str, sink: str, checkpoint: str, schema: T.StructType,
                         files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append metric events to a table that holds each metric_id once."""
    append_stream(read_feed(spark, feed, schema, files_per_batch), sink, ["metric_id"], "received_at", checkpoint)


# ---------------------------------------------------------------- run upserts

REPORT_KEY = ["run_id", "ingested_at"]


def upsert_runs(spark: SparkSession, feed: str, target: str, checkpoint: str, schema: T.StructType,
                files_per_batch: int = FILES_PER_BATCH) -> None:
    """Upsert run reports by run_id into a log-structured table; the latest ingested_at wins."""
    append_stream(read_feed(spark, feed, schema, files_per_batch), target, REPORT_KEY, "ingested_at", checkpoint, current_runs)


def read_current_runs(spark: SparkSession, target: str, schema: T.StructType,
                      snapshot: str | None = None) -> DataFrame:
    """Merge on read: per run_id the stored row with the greatest ingested_at.

    With a ``snapshot`` written by ``compact_runs``, only log rows of later batches are read next to
    it (files of earlier batches are skipped by their statistics), so reads stay bounded as the log grows.
    """
    log = read_log(spark, target, schema).select(*schema.names, "batch_id")
    if snapshot is None:
        return current_runs(log).drop("batch_id")
    snap = spark.read.parquet(snapshot)
    through = snap.agg(F.max("through_batch")).first()[0]
    newer = log.where(F.col("batch_id") > F.lit(through if through is not None else -1)).drop("batch_id")
    return current_runs(snap.select(*schema.names).unionByName(newer))


def compact_runs(spark: SparkSession, target: str, schema: T.StructType, snapshot: str) -> DataFrame:
    """Write the merged view of a run log as a snapshot table (one row per run_id).

    ``snapshot`` is a new folder. Readers can start from it plus the log rows of later batches; the
    log itself is left in place, so compaction never races with a running stream.
    """
    merged = read_log(spark, target, schema).drop("arrival_month")
    last = merged.agg(F.max("batch_id")).first()[0]
    snap = current_runs(merged).drop("batch_id").withColumn("through_batch", F.lit(last).cast("long"))
    snap.write.parquet(snapshot)
    return spark.read.parquet(snapshot)


# ---------------------------------------------------------------- z-score alerts against a baseline

def store_baseline(runs: DataFrame, cutoff: str, folder: str) -> DataFrame:
    """Mean and sample stddev per metric over the latest version of runs ingested before ``cutoff``."""
    before = clean_values(current_runs(runs.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))),
                          PROFILE_METRICS)
    stats = before.agg(*[F.avg(m).alias(f"{m}__mean") for m in PROFILE_METRICS],
                       *[F.stddev_samp(m).alias(f"{m}__stddev") for m in PROFILE_METRICS])
    stats.write.parquet(folder)
    return runs.sparkSession.read.parquet(folder)


def zscore_alerts(spark: SparkSession, feed: str, baseline: DataFrame, cutoff: str, sink: str, checkpoint: str,
                  schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Alert once on each run report ingested from ``cutoff`` on whose z-score exceeds 3 (rows of ``ZSCORE_ALERTS``)."""
    lit = stat_literal_map(baseline)
    rows = read_feed(spark, feed, schema, files_per_batch).where(F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    zs = [zscore(e, lit[f"{m}__mean"], lit[f"{m}__stddev"]) for m, e in metric_exprs(PROFILE_METRICS).items()]
    top = F.array_max(F.filter(F.array(*zs), lambda z: z.isNotNull()))
    alerts = rows.select("run_id", "ingested_at", top.alias("_z")).where(F.col("_z") > 3).select(
        "run_id", "ingested_at", F.round("_z", 2).alias("max_zscore"))
    append_stream(alerts, sink, REPORT_KEY, "ingested_at", checkpoint)


ZSCORE_ALERTS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
                              T.StructField("max_zscore", T.DoubleType())])
RULE_ALERTS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
                            T.StructField("rules", T.ArrayType(T.StringType()))])


# ---------------------------------------------------------------- rule alerts

RULE_NAMES = ["high_cost", "long_training", "negative_accuracy", "perfect_accuracy", "tiny_dataset"]


def rule_checks() -> dict[str, Column]:
    acc, cost, hours = nan_to_null("accuracy"), nan_to_null("cost_usd"), nan_to_null("training_hours")
    return {"perfect_accuracy": acc >= 0.999, "negative_accuracy": acc < 0,
            "tiny_dataset": F.col("dataset_size") < 100, "high_cost": cost > 1500, "long_training": hours > 100}


def rule_alerts(spark: SparkSession, feed: str, sink: str, checkpoint: str, schema: T.StructType,
                files_per_batch: int = FILES_PER_BATCH) -> None:
    """Alert once on each run report breaking a domain rule, listing the broken rules (rows of ``RULE_ALERTS``)."""
    checks = rule_checks()
    names = F.filter(F.array(*[F.when(checks[n], F.lit(n)) for n in RULE_NAMES]), lambda x: x.isNotNull())
    alerts = read_feed(spark, feed, schema, files_per_batch).select("run_id", "ingested_at", names.alias("rules")).where(F.size("rules") > 0)
    append_stream(alerts, sink, REPORT_KEY, "ingested_at", checkpoint)


# ---------------------------------------------------------------- drift in order of ingestion

DRIFT_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("model_name", T.StringType()), T.StructField("accuracy", T.DoubleType()),
])


def drift_alerts_stream(spark: SparkSession, feed: str, sink: str, checkpoint: str, schema: T.StructType,
                        files_per_batch: int = FILES_PER_BATCH) -> None:
    """Log the completed runs of each batch with their accuracy; see ``read_drift_alerts``."""
    kept = (read_feed(spark, feed, schema, files_per_batch).where(F.col("status") == "completed")
            .select("run_id", "ingested_at", model_key("model_name").alias("model_name"),
                    nan_to_null("accuracy").alias("accuracy")))
    append_stream(kept, sink, REPORT_KEY, "ingested_at", checkpoint)


def read_drift_alerts(spark: SparkSession, sink: str, threshold: float = 0.1) -> DataFrame:
    """Runs whose accuracy differs by more than ``threshold`` from their model's previous completed run.

    Runs are compared in (ingested_at, run_id) order over all batches, so a report that lands late
    takes its place in the series, and the run after it is compared with it.
    """
    runs = read_rows(spark, sink, DRIFT_RUNS)
    series = with_preceding(runs, ["model_name"], ["ingested_at", "run_id"], F.to_date("ingested_at"), 1,
                            lambda w: {"prev_accuracy": F.lag("accuracy").over(w)})
    return (series.where(F.abs(F.col("accuracy") - F.col("prev_accuracy")) > threshold)
            .select("run_id", "ingested_at", "model_name", "accuracy", "prev_accuracy"))


# ---------------------------------------------------------------- hourly metric windows

LATE_HOURS = 24
HOUR = 3_600_000_000  # microseconds
WINDOW_EVENTS = T.StructType([
    T.StructField("metric_id", T.LongType()), T.StructField("metric_name", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])
WINDOWS = T.StructType([
    T.StructField("metric_name", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("events", T.LongType()), T.StructField("mean_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()), T.StructField("max_value", T.DoubleType()),
])
EMITTED = T.StructType([*WINDOWS.fields, T.StructField("through_batch", T.LongType())])
PROGRESS = T.StructType([T.StructField("through_batch", T.LongType()), T.StructField("closed_until", T.TimestampNTZType())])


def on_time() -> Column:
    return hours_between(F.col("received_at"), F.col("logged_at")) <= LATE_HOURS


def windowed_metric_stats_stream(spark: SparkSession, feed: str, target: str, late_sink: str, checkpoint: str,
                                 schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Log on-time events below ``target``, emit the windows that became final, and send late events to a side sink."""
    feed_rows = read_feed(spark, feed, schema, files_per_batch).withColumn("metric_name", metric_key("metric_name"))
    events = feed_rows.where(on_time()).select("metric_id", "metric_name", "logged_at", "received_at", finite_or_null("value").alias("value"))
    append_stream(events, f"{target}/events", ["metric_id"], "received_at", f"{checkpoint}/windows")
    late = feed_rows.where(~on_time()).select(
        "metric_id", "run_id", "metric_name", "logged_at", "received_at",
        hours_between(F.col("received_at"), F.col("logged_at")).alias("lag_hours"))
    append_stream(late, late_sink, ["metric_id"], "received_at", f"{checkpoint}/late")
    emit_windows(spark, target)


def window_start() -> Column:
    micros = ntz_micros("logged_at")
    return micros_to_ntz(micros - F.pmod(micros, F.lit(HOUR)))


def window_stats(events: DataFrame) -> DataFrame:
    return (events.groupBy("metric_name", window_start().alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def window_progress(spark: SparkSession, target: str) -> tuple:
    """The last batch whose events were considered, and the hour up to which windows were emitted."""
    spark.createDataFrame([], PROGRESS).write.mode("ignore").parquet(f"{target}/progress")
    return tuple(spark.read.schema(PROGRESS).parquet(f"{target}/progress").agg(F.max("through_batch"), F.max("closed_until")).first())


def emit_windows(spark: SparkSession, target: str) -> None:
    """Append the windows that became final since the last call to ``target``/emitted.

    A window is final when a day has passed between its end and the latest arrival: an event that
    still comes is late. Each is emitted once. Only if a file lands out of order with on-time events
    of an emitted window is that window computed anew and emitted again, with a greater
    ``through_batch``. Only files with events of the hours due are read, by their statistics.
    """
    spark.createDataFrame([], EMITTED).write.mode("ignore").parquet(f"{target}/emitted")
    seen, closed = window_progress(spark, target)
    log = read_log(spark, f"{target}/events", WINDOW_EVENTS)
    fresh = log if seen is None else log.where(F.col("batch_id") > seen)
    through, newest = fresh.agg(F.max("batch_id"), F.max("received_at")).first()
    if newest is None:
        return
    until = newest.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=LATE_HOURS)
    until = max(until, closed or until)
    touched = fresh.where(F.col("logged_at") < ntz(until))
    if closed is not None:  # windows that had all their events before and only now became final
        touched = touched.union(log.where((F.col("logged_at") >= ntz(closed)) & (F.col("logged_at") < ntz(until))))
    due = touched.select(F.col("metric_name").alias("due_name"), window_start().alias("due_start")).distinct()
    due = materialize(due, spark, "metric_windows", "due")
    first, last = due.agg(F.min("due_start"), F.max("due_start")).first()
    if first is not None:
        hours = (F.col("logged_at") >= ntz(first)) & (F.col("logged_at") < ntz(last + dt.timedelta(hours=1)))
        same = F.col("metric_name").eqNullSafe(F.col("due_name")) & (window_start() == F.col("due_start"))
        final = window_stats(log.where(hours).join(due, same, "left_semi"))
        final.withColumn("through_batch", F.lit(through)).write.mode("append").parquet(f"{target}/emitted")
    spark.createDataFrame([(through, until)], PROGRESS).write.mode("append").parquet(f"{target}/progress")


def read_windows(spark: SparkSession, target: str, final_only: bool = False) -> DataFrame:
    """Hourly statistics per metric by log time: the emitted windows and, unless ``final_only``, those still open."""
    _, closed = window_progress(spark, target)
    emitted = spark.read.schema(EMITTED).parquet(f"{target}/emitted")
    final = emitted.groupBy("metric_name", "window_start").agg(
        F.max(F.struct("through_batch", *WINDOWS.names[2:])).alias("w")).select("metric_name", "window_start", "w.*").drop("through_batch")
    if final_only:
        return final
    log = read_log(spark, f"{target}/events", WINDOW_EVENTS)
    if closed is not None:
        log = log.where(F.col("logged_at") >= ntz(closed))
    return final.unionByName(window_stats(log))


# ---------------------------------------------------------------- incremental combined scoring

ALERT_OUT = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("outlier_score", T.IntegerType()),
    T.StructField("likely_cause", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
])


def store_score_stats(runs: DataFrame, folder: str) -> DataFrame:
    """The fixed statistics of the combined score (means, stddevs, quartiles) over all current runs."""
    cur = clean_values(current_runs(runs), PROFILE_METRICS + ["loss"])
    names = ["cost_usd", "accuracy", "training_hours"]
    wide_stats(metric_summary(cur, metric_exprs(names), probs=[0.25, 0.75]), names).write.parquet(folder)
    return runs.sparkSession.read.parquet(folder)


def score_batches(spark: SparkSession, feed: str, stats: DataFrame, target: str, checkpoint: str,
                  schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Rescore each batch's newest run versions with the ten flags and replace their alerts.

    Every rescored version gets a row, also when it does not qualify, so a later version can clear
    an earlier alert; ``read_alerts`` keeps the row of each run's latest version and then the rows
    scoring at least 2.
    """
    lit = stat_literal_map(stats)

    def prepare(batch: DataFrame) -> DataFrame:
        newest = clean_values(current_runs(batch), PROFILE_METRICS + ["loss"])
        scored = newest.select("*", *[v.alias(k) for k, v in lit.items()])
        return scored.select("run_id", score(score_conditions(scored)).alias("outlier_score"),
                             first_cause(cause_rules()).alias("likely_cause"), "ingested_at")

    append_stream(read_feed(spark, feed, schema, files_per_batch), target, REPORT_KEY, "ingested_at", checkpoint, prepare)


def read_alerts(spark: SparkSession, target: str, min_score: int = 2) -> DataFrame:
    latest = latest_per_key(read_rows(spark, target, ALERT_OUT), "run_id", [F.col("ingested_at").desc()])
    return latest.where(F.col("outlier_score") >= min_score).select("run_id", "outlier_score", "likely_cause")
