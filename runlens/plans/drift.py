"""Run-to-run drift: each run compared with the previous run of the same model in start order.

Series key is the model name trimmed and lower-cased (NULL names form one series); order is the
parsed start time, then run_id. Runs whose start time does not parse are left out. The windows run
per (model, start day) with context rows carried over from earlier days (``with_preceding``), so a
model holding most runs is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import model_key, parse_start_time, round_half_away
from runlens.operators.series import with_preceding
from runlens.plans.outliers import CURRENT_RUNS_SQL, current_once

DRIFT_THRESHOLD = 0.1
SERIES_COLUMNS = ["run_id", "model_name", "timestamp", "accuracy", "loss"]


def day_bucket(ts: str = "timestamp") -> Column:
    return F.to_date(F.col(ts))


def series_of(runs: DataFrame) -> DataFrame:
    """(run_id, model_name key, timestamp parsed, accuracy, loss) for runs with a start time."""
    return (runs.select("run_id", model_key("model_name").alias("model_name"),
                        parse_start_time("timestamp").alias("timestamp"), "accuracy", "loss")
            .where(F.col("timestamp").isNotNull()))


def with_previous(series: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` from the preceding run of the same model; NULLs are not skipped."""
    return with_preceding(series, ["model_name"], ["timestamp", "run_id"], day_bucket(), 1,
                          lambda w: {f"prev_{c}": F.lag(c).over(w) for c in cols})


def drift_series_of(runs: DataFrame, threshold: float = DRIFT_THRESHOLD,
                    first_label: str = "stable") -> DataFrame:
    prev = with_previous(series_of(runs), ["accuracy", "loss"])
    change = F.abs(F.col("accuracy") - F.col("prev_accuracy"))
    flag = F.when(change > threshold, F.lit("DRIFT")).otherwise(F.lit(first_label))
    return prev.select(
        "run_id", "model_name", "timestamp", "accuracy", "loss", "prev_accuracy", "prev_loss",
        round_half_away(F.col("accuracy") - F.col("prev_accuracy"), 4).alias("accuracy_delta"),
        round_half_away(F.col("loss") - F.col("prev_loss"), 4).alias("loss_delta"),
        flag.alias("drift_flag"),
    ).orderBy(F.col("model_name").asc_nulls_last(), "timestamp", "run_id")


def drift_series(spark: SparkSession, root: str) -> DataFrame:
    """Every run with the previous run of its model, accuracy and loss deltas and a drift flag."""
    return drift_series_of(current_once(spark, root, *SERIES_COLUMNS))


def r4(c: Column) -> Column:
    return round_half_away(c, 4)


def drift_alerts_of(runs: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    prev = with_previous(series_of(runs), ["accuracy", "loss"])
    delta = F.col("accuracy") - F.col("prev_accuracy")
    kept = prev.where(F.abs(delta) > threshold)
    return kept.select(
        "run_id", "model_name", "timestamp", r4(F.col("accuracy")).alias("accuracy"),
        r4(F.col("prev_accuracy")).alias("prev_accuracy"), r4(delta).alias("accuracy_delta"),
        r4(F.col("loss")).alias("loss"), r4(F.col("prev_loss")).alias("prev_loss"),
        r4(F.col("loss") - F.col("prev_loss")).alias("loss_delta"), F.lit("DRIFT").alias("drift_flag"),
        F.abs(delta).alias("_change"),
    ).orderBy(F.col("_change").desc(), "run_id").drop("_change")


def drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose accuracy moved by more than 0.1 from the previous run, largest change first."""
    return drift_alerts_of(current_once(spark, root, *SERIES_COLUMNS))


def loss_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose loss moved by more than 0.1 from the previous run of the same model."""
    prev = with_previous(series_of(current_once(spark, root, *SERIES_COLUMNS)), ["loss"])
    delta = F.col("loss") - F.col("prev_loss")
    return prev.where(F.abs(delta) > DRIFT_THRESHOLD).select(
        "run_id", "model_name", "timestamp", "loss", "prev_loss",
        round_half_away(delta, 4).alias("loss_delta"))


def rolling_accuracy_drift_of(runs: DataFrame, window: int = 5, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    series = series_of(runs)
    with_base = with_preceding(
        series, ["model_name"], ["timestamp", "run_id"], day_bucket(), window,
        lambda w: {"baseline": F.avg("accuracy").over(w.rowsBetween(-window, -1))})
    dev = F.col("accuracy") - F.col("baseline")
    return with_base.where(F.col("accuracy").isNotNull() & F.col("baseline").isNotNull()
                           & (F.abs(dev) > threshold)).select(
        "run_id", "model_name", "accuracy", "baseline", dev.alias("deviation"))


def rolling_accuracy_drift(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose accuracy differs by more than 0.1 from the mean of the previous five runs."""
    return rolling_accuracy_drift_of(current_once(spark, root, *SERIES_COLUMNS))


def drift_summary_by_model(spark: SparkSession, root: str, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Per model key: runs in its series, drift alerts, the share of runs drifting, the largest change."""
    prev = with_previous(series_of(current_once(spark, root, *SERIES_COLUMNS)), ["accuracy"])
    change = F.abs(F.col("accuracy") - F.col("prev_accuracy"))
    return prev.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(change > threshold, 1)).alias("drift_alerts"),
        (F.count(F.when(change > threshold, 1)) / F.count(F.lit(1))).alias("drift_share"),
        F.max(change).alias("max_abs_change"))


# ---------------------------------------------------------------- DuckDB statements of the same results (for the tests)

_SERIES_SQL = CURRENT_RUNS_SQL + """,
series AS (
  SELECT run_id, lower(trim(model_name)) AS model_name,
         coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'),
                  try_strptime(timestamp, '%d/%m/%Y %H:%M')) AS ts, accuracy, loss
  FROM cur),
prev AS (
  SELECT *, lag(accuracy) OVER w AS prev_accuracy, lag(loss) OVER w AS prev_loss,
         avg(accuracy) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline
  FROM series WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY model_name ORDER BY ts, run_id))
"""

DRIFT_SERIES_SQL = _SERIES_SQL + """
SELECT run_id, model_name, ts AS timestamp, accuracy, loss, prev_accuracy, prev_loss,
       round(accuracy - prev_accuracy, 4) AS accuracy_delta, round(loss - prev_loss, 4) AS loss_delta,
       CASE WHEN abs(accuracy - prev_accuracy) > 0.1 THEN 'DRIFT' ELSE 'stable' END AS drift_flag
FROM prev ORDER BY model_name NULLS LAST, ts, run_id
"""

DRIFT_ALERTS_SQL = _SERIES_SQL + """
SELECT run_id, model_name, ts AS timestamp, round(accuracy, 4) AS accuracy, round(prev_accuracy, 4) AS prev_accuracy,
       round(accuracy - prev_accuracy, 4) AS accuracy_delta, round(loss, 4) AS loss, round(prev_loss, 4) AS prev_loss,
       round(loss - prev_loss, 4) AS loss_delta, 'DRIFT' AS drift_flag
FROM prev WHERE abs(accuracy - prev_accuracy) > 0.1
ORDER BY abs(accuracy - prev_accuracy) DESC, run_id
"""

LOSS_DRIFT_ALERTS_SQL = _SERIES_SQL + """
SELECT run_id, model_name, ts AS timestamp, loss, prev_loss, round(loss - prev_loss, 4) AS loss_delta
FROM prev WHERE abs(loss - prev_loss) > 0.1
"""

ROLLING_ACCURACY_DRIFT_SQL = _SERIES_SQL + """
SELECT run_id, model_name, accuracy, baseline, accuracy - baseline AS deviation
FROM prev WHERE accuracy IS NOT NULL AND baseline IS NOT NULL AND abs(accuracy - baseline) > 0.1
"""

DRIFT_SUMMARY_BY_MODEL_SQL = _SERIES_SQL + """
SELECT model_name, count(*) AS runs, count(*) FILTER (WHERE abs(accuracy - prev_accuracy) > 0.1) AS drift_alerts,
       count(*) FILTER (WHERE abs(accuracy - prev_accuracy) > 0.1) / count(*) AS drift_share,
       max(abs(accuracy - prev_accuracy)) AS max_abs_change
FROM prev GROUP BY model_name
"""
