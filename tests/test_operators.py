"""Operators on small hand-made tables: exact quantiles, detectors, scores, causes."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runlens.operators.quantiles import metric_summary, qcol
from runlens.plans import outliers

T0 = dt.datetime(2024, 1, 1)
RUN_COLS = ("run_id string, model_name string, cost_usd double, accuracy double, loss double, "
            "training_hours double, dataset_size int, ingested_at timestamp_ntz")


def runs(spark, rows):
    """Current-run rows (run_id, cost, accuracy, loss, hours, dataset_size); values made up."""
    data = [(f"run-{i:04d}", "m", c, a, lo, h, d, T0) for i, (c, a, lo, h, d) in enumerate(rows)]
    return spark.createDataFrame(data, RUN_COLS)


def brute_quantile(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    return xs[math.ceil(p * len(xs)) - 1] if math.ceil(p * len(xs)) > 0 else None


def test_quartiles_of_small_list(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 12]], "x double")
    row = metric_summary(df, {"x": F.col("x")}, probs=[0.25, 0.75]).first()
    assert (row[qcol(0.25)], row[qcol(0.75)]) == (2.0, 6.0)


def test_empty_input_gives_one_row_per_metric(spark):
    empty = spark.createDataFrame([], RUN_COLS)
    rows = outliers.profile_of(empty, [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).collect()
    assert sorted(r["metric"] for r in rows) == sorted(outliers.PROFILE_METRICS)
    assert all(r["cnt"] == 0 and r["mean"] is None and r["p50"] is None for r in rows)
    assert outliers.zscore_outliers_of(empty).count() == 0
    assert outliers.iqr_outliers_of(empty).count() == 0


def test_constant_metric_gives_null_z(spark):
    df = runs(spark, [(10.0, 0.5, 0.1, 1.0, 1000)] * 5)
    assert outliers.zscore_outliers_of(df).count() == 0


@pytest.mark.parametrize("zeros,kept", [(9, 0), (10, 1)])
def test_zscore_threshold_edge(spark, zeros, kept):
    rows = [(0.0, 0.5, 0.1, 1.0, 1000)] * zeros + [(100.0, 0.5, 0.1, 1.0, 1000)]
    got = outliers.zscore_outliers_of(runs(spark, rows)).collect()
    assert len(got) == kept


def test_iqr_fence_edge(spark):
    base = [1, 2, 3, 4, 5, 6, 7]
    for top, kept in [(12.0, 0), (12.01, 1)]:
        rows = [(float(v), 0.5, 0.1, 1.0, 1000) for v in base] + [(top, 0.5, 0.1, 1.0, 1000)]
        assert outliers.iqr_outliers_of(runs(spark, rows)).count() == kept


def test_null_metric_flag_is_no(spark):
    rows = [(float(v), 0.5, 0.1, 1.0, 1000) for v in range(1, 9)] + [(500.0, 0.5, 0.1, None, 1000)]
    got = outliers.iqr_outliers_of(runs(spark, rows)).collect()
    assert [(r["cost_outlier"], r["hours_outlier"]) for r in got] == [("YES", "no")]


def test_percentile_cutoffs_on_one_to_500(spark):
    rows = [(float(v), 0.5, 0.1, 1.0, 1000) for v in range(1, 501)]
    bounds = {r["metric"]: (r["p01"], r["p99"]) for r in outliers.percentile_bounds_of(runs(spark, rows)).collect()}
    assert bounds["cost_usd"] == (5.0, 495.0)
    assert outliers.percentile_outliers_of(runs(spark, rows)).where("cost_extreme = 'YES'").count() == 9


@pytest.mark.parametrize("values,cause", [
    ((3000.0, -0.1, 0.3, 1.0, 1000), "logging_bug"),
    ((10.0, 0.999, 0.005, 1.0, 50), "data_leakage"),
    ((10.0, 0.999, 0.01, 1.0, 50), "tiny_dataset"),
])
def test_cause_priority(spark, values, cause):
    rows = [(10.0, 0.5, 0.3, 1.0, 1000)] * 20 + [values]
    scored = outliers.scored_of(runs(spark, rows)).where(F.col("run_id") == "run-0020").first()
    assert scored["likely_cause"] == cause
    assert scored["outlier_score"] >= 2


def test_statistical_flags_alone_leave_cause_null(spark):
    rows = [(100.0, 0.5, 0.3, 1.0, 1000)] * 99 + [(1500.0, 0.5, 0.3, 1.0, 1000)]
    got = outliers.combined_outliers_of(runs(spark, rows)).collect()
    assert [(r["run_id"], r["outlier_score"], r["likely_cause"]) for r in got] == [("run-0099", 2, None)]


def test_nan_counts_as_null(spark):
    rows = [(float(v), 0.5, 0.3, 1.0, 1000) for v in range(10)] + [(float("nan"), 0.5, 0.3, 1.0, 1000)]
    df = outliers.clean_values(runs(spark, rows), outliers.PROFILE_METRICS)
    prof = {r["metric"]: r for r in outliers.profile_of(df, [0.5], ["median"]).collect()}
    assert prof["cost_usd"]["cnt"] == 10 and prof["cost_usd"]["mean"] == 4.5


values_lists = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=0, max_size=60)


@settings(max_examples=25, deadline=None)
@given(values=values_lists, parts=st.integers(1, 7))
def test_exact_quantiles_match_brute_force(spark, values, parts):
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(values)], "x double, g int").repartition(parts)
    glob = metric_summary(df, {"x": F.col("x")}, probs=probs).first()
    for p in probs:
        assert glob[qcol(p)] == brute_quantile(values, p)
    grouped = {r["g"]: r for r in metric_summary(df, {"x": F.col("x")}, ["g"], probs=probs).collect()}
    for g, r in grouped.items():
        part = [v for i, v in enumerate(values) if i % 3 == g]
        for p in probs:
            assert r[qcol(p)] == brute_quantile(part, p)


def test_exact_quantiles_with_a_hot_value(spark):
    # A third of the rows share one value; the answer must still be exact and the same at any partitioning.
    values = [7.0] * 3000 + [float(v) for v in range(6000)]
    probs = [0.01, 0.3, 0.5, 0.99]
    for parts in (1, 8):
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
        row = metric_summary(df, {"x": F.col("x")}, probs=probs).first()
        assert [row[qcol(p)] for p in probs] == [brute_quantile(values, p) for p in probs]


def test_exact_quantiles_on_a_large_compressed_sketch(spark):
    # 300k distinct doubles: far past the sketch's exact buffer, so the bracket bound is exercised.
    df = spark.range(300_000).select((F.sin(F.col("id") * 12.9898) * 43758.5453).alias("x")).repartition(8)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    row = metric_summary(df, {"x": F.col("x")}, probs=probs).first()
    xs = sorted(r["x"] for r in df.collect())
    assert [row[qcol(p)] for p in probs] == [xs[math.ceil(p * len(xs)) - 1] for p in probs]


def test_distributed_summary_path_matches_local_path(spark, sf001, monkeypatch):
    from runlens.operators import quantiles
    runs = outliers.current(spark, sf001).withColumn("model_name", F.lower(F.trim("model_name")))
    metrics = outliers.metric_exprs(outliers.PROFILE_METRICS)
    local = metric_summary(runs, metrics, ["model_name"], probs=[0.01, 0.5, 0.99]).collect()
    monkeypatch.setattr(quantiles, "MAX_LOCAL_GROUPS", 0)
    spread = metric_summary(runs, metrics, ["model_name"], probs=[0.01, 0.5, 0.99]).collect()
    from tests.conftest import assert_same_rows
    assert_same_rows([tuple(r) for r in spread], [tuple(r) for r in local])


def test_refined_brackets_stay_exact(spark, monkeypatch):
    from runlens.operators import quantiles
    monkeypatch.setattr(quantiles, "REFINE_ROWS", 0)
    monkeypatch.setattr(quantiles, "REFINE_BUCKETS", 7)
    values = [7.0] * 500 + [float(v) * 0.37 for v in range(3000)] + [1e6, -1e6]
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)], "x double, g int").repartition(5)
    probs = [0.01, 0.25, 0.5, 0.99]
    row = metric_summary(df, {"x": F.col("x")}, probs=probs).first()
    assert [row[qcol(p)] for p in probs] == [brute_quantile(values, p) for p in probs]
    grouped = {r["g"]: r for r in metric_summary(df, {"x": F.col("x")}, ["g"], probs=probs).collect()}
    for g, r in grouped.items():
        part = [v for i, v in enumerate(values) if i % 2 == g]
        assert [r[qcol(p)] for p in probs] == [brute_quantile(part, p) for p in probs]
