"""Laws of the jobs whose output is not a fixed statement: samples, plants, clusters, parsers, sinks."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from runlens.plans import outliers, quality, robust, storage, summaries
from runlens.sources.tables import RUN_COLUMNS


def test_trimmed_zscore_laws(spark, sf001):
    rows = {r["metric"]: r for r in robust.iterative_trimmed_zscore(spark, sf001).collect()}
    prof = {r["metric"]: r["cnt"] for r in outliers.profile_of(outliers.current(spark, sf001), [0.5], ["m"]).collect()}
    for m, r in rows.items():
        assert r["removed"] + r["kept"] == prof[m]
        assert (r["rounds"] == 0) == (r["removed"] == 0) and r["final_stddev"] > 0


def test_csv_round_trip_keeps_text(spark, sf001):
    back = storage.csv_round_trip(spark, sf001)
    src = summaries.current_runs(spark, sf001).select(*RUN_COLUMNS)
    assert back.count() == src.count()
    diff = src.select("run_id", "model_name", "timestamp").exceptAll(back.select("run_id", "model_name", "timestamp"))
    assert diff.count() == 0


def test_json_scan_keeps_every_delivery(spark, sf001):
    back = storage.json_metrics_scan(spark, sf001)
    src = spark.read.parquet(f"{sf001}/run_metrics.parquet")
    assert back.count() == src.count()
    assert back.select("metric_id").exceptAll(src.select("metric_id")).count() == 0


def test_partitioned_write_covers_all_runs(spark, sf001):
    rows = storage.write_runs_partitioned(spark, sf001).agg(F.sum("rows")).first()[0]
    assert rows == summaries.current_runs(spark, sf001).count()


def test_merge_is_repeatable(spark, sf001):
    a = storage.merge_run_uploads(spark, sf001)
    b = storage.merge_run_uploads(spark, sf001)
    assert a.count() == a.select("run_id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_agrees_with_validation(spark, sf001):
    counts = {r["rule"]: r["violations"] for r in quality.validate_runs(spark, sf001).collect()}
    q = quality.quarantine_invalid_runs(spark, sf001)
    listed = {r["reason"]: r["count"] for r in q.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()}
    assert {k: v for k, v in counts.items() if v} == listed


def test_normalized_names_are_stable(spark, sf001):
    names = quality.normalize_model_names(spark, sf001)
    twice = names.select("normalized_name", quality.normalized_name(F.col("normalized_name")).alias("again"))
    assert twice.where(~F.col("normalized_name").eqNullSafe(F.col("again"))).count() == 0
    assert names.where(F.col("raw_name").isNull()).select("registered").first()["registered"] is False


def test_batch_report_counts(spark, sf001):
    got = {r["analysis"]: (r["row_count"], r["status"]) for r in storage.outlier_report_batch(spark, sf001).collect()}
    assert got["profile"] == (4, "succeeded")
    assert got["combined"][0] == outliers.combined_outliers(spark, sf001).count()


def test_planted_kinds_found_and_missed_by_each_detector(spark, sf001):
    from runlens.plans import reviews
    recall = {(r["kind"], r["detector"]): r["recall"] for r in reviews.detector_recall_by_kind(spark, sf001).collect()}
    found = {("runaway_cost", d) for d in ("zscore", "iqr", "percentile", "combined")}
    found |= {("long_training", d) for d in ("zscore", "iqr", "percentile", "combined")}
    found |= {("impossible_metrics", d) for d in ("zscore", "percentile", "combined")}
    found |= {("perfect_accuracy", "percentile"), ("tiny_dataset", "percentile")}
    missed = {("perfect_accuracy", d) for d in ("zscore", "combined")} | {("tiny_dataset", d) for d in ("zscore", "iqr", "combined")}
    for key in found:
        assert recall[key] >= 0.8, key
    for key in missed:
        assert recall[key] <= 0.35, key


def test_raising_the_threshold_never_adds_rows(spark, sf001):
    runs = outliers.current(spark, sf001)
    at3 = {r["run_id"] for r in outliers.zscore_outliers_of(runs, 3.0).collect()}
    at4 = {r["run_id"] for r in outliers.zscore_outliers_of(runs, 4.0).collect()}
    at9 = {r["run_id"] for r in outliers.zscore_outliers_of(runs, 9.0).collect()}
    assert at9 <= at4 <= at3


def test_alerts_are_the_drifting_rows_of_the_series(spark, sf001):
    from runlens.plans import drift
    series = {r["run_id"] for r in drift.drift_series(spark, sf001).where(F.col("drift_flag") == "DRIFT").collect()}
    alerts = {r["run_id"] for r in drift.drift_alerts(spark, sf001).collect()}
    assert series == alerts


def test_detectors_do_not_depend_on_partitioning(spark, sf001):
    runs = outliers.current(spark, sf001)
    for job in (outliers.zscore_outliers_of, outliers.iqr_outliers_of, outliers.percentile_outliers_of,
                outliers.combined_outliers_of):
        a = job(runs.repartition(3))
        b = job(runs.repartition(13).orderBy(F.xxhash64("run_id")))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trimming_over_collapsed_values_matches_row_form(spark, sf001):
    runs = outliers.current(spark, sf001).select(*[F.col(m).cast("double").alias(m) for m in outliers.PROFILE_METRICS])
    plain = robust.trimmed_stats(runs, outliers.PROFILE_METRICS)
    long = runs.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("x"))
                                          for m in outliers.PROFILE_METRICS]))).where(F.col("x").isNotNull())
    counted = robust.trimmed_stats_counted(long.groupBy("metric", "x").agg(F.count(F.lit(1)).alias("c")),
                                           outliers.PROFILE_METRICS)
    for a, b in zip(plain, counted):
        assert a[:4] == b[:4]
        assert math.isclose(a[4], b[4], rel_tol=1e-9) and math.isclose(a[5], b[5], rel_tol=1e-9)
