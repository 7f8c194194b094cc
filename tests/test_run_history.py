"""Jobs over the history of runs, against plain Python versions and the laws they keep."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from runlens.plans import changes, forecast, outliers, screening, shifts, storage, tags
from runlens.session import run_folder
from runlens.sources.files import read_json_lines, write_json_lines
from runlens.sources.tables import RUN_COLUMNS, run_metrics, run_upload_lines


def newest(spark, root):
    """Current runs with model key and start, from the outlier jobs' own series."""
    runs = outliers.current(spark, root)
    return runs.join(drift_series(runs), "run_id").collect()


def drift_series(runs):
    from runlens.plans.drift import series_of
    return series_of(runs).select("run_id", F.col("model_name").alias("key"), F.col("timestamp").alias("start"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distribution_distance_equals_brute_force(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    values = defaultdict(lambda: defaultdict(list))
    for r in newest(spark, root):
        for metric in ("accuracy", "loss"):
            if r[metric] is not None and math.isfinite(r[metric]):
                values[r.key, metric][r.start.date().replace(day=1)].append(r[metric])
    want = {}
    for (key, metric), months in values.items():
        order = sorted(months)
        for a, b in zip(order, order[1:]):
            x, y = sorted(months[a]), sorted(months[b])
            apart = max(abs(bisect.bisect_right(x, v) / len(x) - bisect.bisect_right(y, v) / len(y)) for v in x + y)
            want[key, metric, b] = (a, len(y), len(x), apart)
    got = {(r.model_name, r.metric, r.start_month): (r.prev_month, r.runs, r.prev_runs, r.distance)
           for r in shifts.model_distribution_drift(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:3] == want[k][:3] and got[k][3] == pytest.approx(want[k][3]) for k in want)


def test_equal_months_have_no_distance(spark):
    rows = [(f"r{i}", f"2024-0{m}-03 10:00:00", None, v, None) for m in (1, 3) for i, v in enumerate([0.5, -0.0, 0.7, 0.5])]
    runs = spark.createDataFrame(rows, "run_id string, timestamp string, model_name string, accuracy double, loss double")
    (got,) = shifts.distribution_drift_of(runs).collect()
    assert (got.model_name, got.prev_month, got.runs, got.distance) == (None, dt.date(2024, 1, 1), 4, 0.0)


def plain_change_points(series):
    found, since = [], 0
    while since < len(series):
        up = down = 0.0
        zero = {"up": since, "down": since}
        for i in range(since + 1, len(series)):
            level = math.fsum(v for _, v in series[since:i]) / (i - since)
            up, down = max(0.0, up + series[i][1] - level - 0.01), max(0.0, down + level - series[i][1] - 0.01)
            if up > 1 or down > 1:
                way = "up" if up > 1 else "down"
                found.append((series[i][0], way, level, series[zero[way] + 1][0]))
                break
            zero = {"up": i if up == 0 else zero["up"], "down": i if down == 0 else zero["down"]}
        else:
            break
        since = i + 1
    return found


def test_change_points_equal_a_plain_scan_and_find_planted_shifts(spark):
    draw, rows, want = random.Random(6), [], {}
    for model, levels in {"one": [0.7, 0.76, 0.7], "two": [0.8], None: [0.6, 0.9]}.items():
        series = [(f"{model}-{i:04}", draw.gauss(levels[i // 150], 0.01)) for i in range(150 * len(levels))]
        want |= {found[0]: (model, *found[1:]) for found in plain_change_points(series)}
        at = dt.datetime(2024, 1, 1)
        rows += [(run, (at + dt.timedelta(hours=7 * i)).strftime("%Y-%m-%d %H:%M:%S"), model and f" {model.upper()} ", v)
                 for i, (run, v) in enumerate(series)]
    rows += [("nan", "2024-02-01 00:00:00", "one", float("nan")), ("none", "2024-02-01 00:00:00", "one", None),
             ("perfect", "2024-02-01 00:00:00", "one", 1.0), ("undated", "soon", "one", 0.1)]
    draw.shuffle(rows)
    runs = spark.createDataFrame(rows, "run_id string, timestamp string, model_name string, accuracy double").repartition(6)
    got = {r.run_id: (r.model_name, r.direction, r.level, r.since_run_id) for r in shifts.change_points_of(runs).collect()}
    assert got.keys() == want.keys() and {v[0] for v in got.values()} == {"one", None}
    for run, (model, way, level, since) in want.items():
        assert got[run] == (model, way, pytest.approx(level), since)


def test_forecasts_are_close_and_ignore_later_events(spark, sf001):
    raw = run_metrics(spark, sf001)
    out = run_folder(spark, "test_forecast")
    before = {r.run_id: r.predicted_accuracy for r in forecast.forecast_of(raw, out).collect()}
    report = spark.read.parquet(f"{out}/report").first()
    assert report.test_runs >= 20 and report.mean_absolute_error <= 0.03
    assert None not in before.values()

    length = raw.groupBy("run_id").agg(F.max("epoch").alias("length"))
    late = (2 * F.col("epoch") > F.col("length")) & F.substring("run_id", -1, 1).isin("0", "1")
    changed = raw.join(length, "run_id").withColumn("value", F.when(late, 0.123).otherwise(F.col("value"))).select(raw.columns)
    after = {r.run_id: r.predicted_accuracy for r in forecast.forecast_of(changed, run_folder(spark, "test_forecast")).collect()}
    assert after == pytest.approx(before, abs=1e-9)


def test_forecast_without_runs_to_learn_from(spark):
    rows = [(i, "val_accuracy", "run-0", e, dt.datetime(2024, 1, 1), v) for i, (e, v) in enumerate([(0, 0.4), (1, 0.5), (2, 0.6)])]
    raw = spark.createDataFrame(rows, "metric_id long, metric_name string, run_id string, epoch int, logged_at timestamp_ntz, value double")
    assert [tuple(r) for r in forecast.forecast_of(raw, run_folder(spark, "test_forecast")).collect()] == [("run-0", 0.5)]


def test_screening_sorts_uploads_and_no_line_changes_another(spark, sf001):
    lines, out = run_upload_lines(spark, sf001), run_folder(spark, "test_screening")
    tracked = outliers.current(spark, sf001)
    got = {(r.file_name, r.line_no): (r.outlier_score, r.likely_cause, r.accepted) for r in screening.screen_uploads_of(lines, tracked, out).collect()}
    accepted, held, bad = (spark.read.parquet(f"{out}/{name}") for name in ("accepted", "held_back", "quarantine"))
    assert accepted.count() == sum(a for _, _, a in got.values()) and held.count() == sum(not a for _, _, a in got.values()) > 0
    assert set(RUN_COLUMNS) <= set(accepted.columns) and bad.where("reason is null").isEmpty() and not bad.isEmpty()
    assert all((score < 2) == accepted for score, _, accepted in got.values())

    fewer = screening.screen_uploads_of(lines.where("line_no % 3 = 0"), tracked, run_folder(spark, "test_screening")).collect()
    assert fewer and all(got[r.file_name, r.line_no] == (r.outlier_score, r.likely_cause, r.accepted) for r in fewer)


def test_tracked_runs_score_as_in_the_combined_report(spark, sf001):
    tracked = outliers.current(spark, sf001)
    as_uploads = screening.score_against(tracked, tracked).where("outlier_score >= 2").select("run_id", "outlier_score", "likely_cause")
    report = outliers.combined_outliers_of(tracked).select("run_id", "outlier_score", "likely_cause")
    assert sorted(map(tuple, as_uploads.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_changes_tell_null_from_nan(spark):
    nan, base = float("nan"), dict.fromkeys(changes.COMPARED_NAMES)
    versions = [{"accuracy": None}, {"accuracy": nan}, {"accuracy": nan, "status": "x "}, {"accuracy": 0.5, "status": "x"}]
    rows = [("r", dt.datetime(2024, 1, 1 + i), *{**base, **v}.values()) for i, v in enumerate(versions) for _ in range(2)]
    schema = ", ".join(["run_id string", "ingested_at timestamp_ntz", *[f"{n} {t.simpleString()}" for n, t in changes.COMPARED]])
    got = changes.run_change_log_of(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.ingested_at.day, r.field, str(r.old_number), r.old_text, str(r.new_number), r.new_text) for r in got) == [
        (2, "accuracy", "None", None, "nan", None), (3, "status", "None", None, "None", "x "),
        (4, "accuracy", "nan", None, "0.5", None), (4, "status", "None", "x ", "None", "x")]


def test_every_part_of_a_tag_set_is_listed_too(spark, sf001):
    got = {tuple(r.tags): r.runs for r in tags.failure_tag_rules(spark, sf001).collect()}
    for held, runs in got.items():
        assert list(held) == sorted(held)
        assert all(got[held[:i] + held[i + 1 :]] >= runs for i in range(len(held)) if len(held) > 1)


def test_tag_sets_of_odd_runs(spark):
    rows = [("failed", ["b", "a", None, "a"]), ("completed", ["a"]), ("failed", None), ("killed", [])]
    runs = spark.createDataFrame(rows, "status string, tags array<string>")
    got = {tuple(r.tags): tuple(r)[1:] for r in tags.frequent_tag_sets(runs).collect()}
    assert got == {("a",): (2, 1, 0.5, 1.0), ("b",): (1, 1, 1.0, 2.0), ("a", "b"): (1, 1, 1.0, 2.0)}
    assert tags.frequent_tag_sets(runs.limit(0)).collect() == []
    assert {r.lift for r in tags.frequent_tag_sets(runs.where("status = 'completed'")).collect()} == {None}


def test_inferred_types_do_not_depend_on_files(spark, odd):
    events = run_metrics(spark, odd).withColumn("value", F.when(F.abs("value") < 1e9, F.col("value")))
    found = set()
    for parts in (1, 7):
        folder = run_folder(spark, "test_json")
        write_json_lines(events.repartition(parts, "metric_id"), folder)
        found.add(frozenset(map(tuple, storage.inferred_fields_of(read_json_lines(spark, folder)).collect())))
    assert len(found) == 1
    assert {(f, t) for f, t, _ in found.pop()} >= {("metric_id", "bigint"), ("value", "double"), ("logged_at", "string")}
