"""Forecast of a run's final accuracy from the first half of its logged curve."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.plans.metrics import events_of, final_order, final_val_accuracy, is_finite
from runlens.session import materialize, run_folder
from runlens.sources.tables import run_metrics

FEATURES = ["last", "at", "last_at", "last_at2", "mean", "mean_at"]


def early_curves_of(events: DataFrame) -> DataFrame:
    """What the first half of each run's curve says: one row per run with a finite validation accuracy there.

    The last value and the mean, each also weighted by how far into the run they stand.
    """
    length = events.groupBy("run_id").agg(F.max("epoch").alias("length"))
    early = (events.where((F.col("metric_name") == "val_accuracy") & is_finite()).join(length, "run_id")
             .where(2 * F.col("epoch") <= F.col("length"))
             .withColumn("share", F.coalesce(F.try_divide("epoch", "length"), F.lit(0.0))))
    curves = early.groupBy("run_id").agg(F.max_by("value", final_order()).alias("last"), F.max("share").alias("at"),
                                         F.avg("value").alias("mean"), F.avg("share").alias("mean_share"))
    return curves.select("run_id", "last", "at", (F.col("last") * F.col("at")).alias("last_at"),
                         (F.col("last") * F.col("at") * F.col("at")).alias("last_at2"), "mean",
                         (F.col("mean") * F.col("mean_share")).alias("mean_at"))


def is_test_run() -> Column:
    """Runs kept out of the fit, to measure its error: those whose id ends in 0 or 1."""
    return F.substring("run_id", -1, 1).isin("0", "1")


def fit_forecast(curves: DataFrame, finals: DataFrame) -> PipelineModel | None:
    """Linear model of the final accuracy, fitted to finished curves outside the test runs; None without any."""
    known = curves.where(~is_test_run()).join(finals, "run_id")
    if known.isEmpty():
        return None
    regression = LinearRegression(featuresCol="features", labelCol="logged_accuracy", predictionCol="predicted_accuracy",
                                  loss="squaredError", regParam=1e-6, solver="normal")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(known)


def forecast_of(raw: DataFrame, out: str) -> DataFrame:
    """Forecasts for all runs. The fitted model is stored in ``out``/model and its error on test runs in ``out``/report."""
    spark = raw.sparkSession
    events = events_of(raw.select("metric_id", "metric_name", "run_id", "epoch", "logged_at", "value"))
    curves = materialize(early_curves_of(events), spark, "final_accuracy_forecast", "curves")
    finals = final_val_accuracy(events)
    model = fit_forecast(curves, finals)
    if model is None:  # nothing to learn from: the accuracy so far
        forecasts = curves.withColumn("predicted_accuracy", F.col("last"))
    else:
        model.write().save(f"{out}/model")
        forecasts = model.transform(curves)
    forecasts = forecasts.select("run_id", "predicted_accuracy")
    error = F.avg(F.abs(F.col("predicted_accuracy") - F.col("logged_accuracy")))
    (forecasts.where(is_test_run()).join(finals, "run_id")
     .agg(F.count(F.lit(1)).alias("test_runs"), error.alias("mean_absolute_error")).write.parquet(f"{out}/report"))
    return forecasts


def final_accuracy_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each run's final validation accuracy from the first half of its curve, to stop hopeless runs early.

    A forecast depends on the run's length and on what it logged up to half of it, on nothing later.
    """
    return forecast_of(run_metrics(spark, root), run_folder(spark, "final_accuracy_forecast"))
