"""Drift series and alerts against their DuckDB statements, plus small hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest
from runlens.plans import drift as d
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("drift_series", d.drift_series, d.DRIFT_SERIES_SQL, True),
    ("drift_alerts", d.drift_alerts, d.DRIFT_ALERTS_SQL, True),
    ("loss_drift_alerts", d.loss_drift_alerts, d.LOSS_DRIFT_ALERTS_SQL, False),
    ("rolling_accuracy_drift", d.rolling_accuracy_drift, d.ROLLING_ACCURACY_DRIFT_SQL, False),
    ("drift_summary_by_model", d.drift_summary_by_model, d.DRIFT_SUMMARY_BY_MODEL_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql, ordered, which):
    root = sf001 if which == "sf0.01" else odd
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(duck_for(root), sql)
    if name == "drift_alerts":
        # Ties in |delta| make the order between equal changes free; compare order on the change.
        assert [abs(r[5]) for r in got] == sorted([abs(r[5]) for r in got], reverse=True)
        ordered = False
    assert_same_rows(got, want, ordered=ordered)


def _runs(spark, rows):
    cols = "run_id string, model_name string, timestamp string, accuracy double, loss double, ingested_at timestamp_ntz"
    return spark.createDataFrame(rows, cols)


def test_double_arithmetic_edge(spark):
    t = dt.datetime(2024, 1, 1)
    runs = _runs(spark, [("r1", "m", "2024-01-01 00:00:00", 0.6, 0.3, t),
                         ("r2", "m", "2024-01-02 00:00:00", 0.7, 0.3, t),
                         ("r3", "m", "2024-01-03 00:00:00", 0.8, 0.3, t)])
    flags = [r["drift_flag"] for r in d.drift_series_of(runs).collect()]
    assert flags == ["stable", "stable", "DRIFT"]


def test_null_accuracy_is_not_skipped(spark):
    t = dt.datetime(2024, 1, 1)
    runs = _runs(spark, [("r1", "m", "2024-01-01 00:00:00", 0.9, 0.3, t),
                         ("r2", "m", "2024-01-02 00:00:00", None, 0.3, t),
                         ("r3", "m", "2024-01-03 00:00:00", 0.5, 0.3, t)])
    assert d.drift_alerts_of(runs).count() == 0


def test_lag_crosses_empty_days_and_buckets(spark):
    # Series spread over far-apart days: the previous run must come from an earlier bucket.
    t = dt.datetime(2024, 1, 1)
    rows = [(f"r{i}", "m", f"2024-{1 + i % 12:02d}-{1 + i % 27:02d} 00:{i:02d}:00", 0.5 + (i % 2) * 0.3, 0.2, t)
            for i in range(40)]
    got = {r["run_id"]: r["prev_accuracy"] for r in d.drift_series_of(_runs(spark, rows)).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    want = {r[0]: (ordered[i - 1][3] if i else None) for i, r in enumerate(ordered)}
    assert got == want


def test_rolling_baseline_uses_five_previous_runs_across_days(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"r{i}", "m", f"2024-01-{1 + i:02d} 00:00:00", 0.5 if i < 6 else 0.9, 0.2, t) for i in range(8)]
    got = d.rolling_accuracy_drift_of(_runs(spark, rows)).orderBy("run_id").collect()
    assert [r["run_id"] for r in got] == ["r6", "r7"]
    assert got[0]["baseline"] == pytest.approx(0.5)
    assert got[1]["baseline"] == pytest.approx((0.5 * 4 + 0.9) / 5)


def test_null_model_is_one_series(spark):
    t = dt.datetime(2024, 1, 1)
    runs = _runs(spark, [("r1", None, "2024-01-01 00:00:00", 0.9, 0.3, t),
                         ("r2", None, "2024-01-02 00:00:00", 0.5, 0.3, t)])
    got = d.drift_alerts_of(runs).collect()
    assert [(r["run_id"], r["model_name"]) for r in got] == [("r2", None)]
    assert got[0].asDict()["accuracy_delta"] == pytest.approx(-0.4)
