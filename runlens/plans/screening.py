"""Screening of uploaded runs before they are merged into the tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.detect import global_stats
from runlens.plans.outliers import PROFILE_METRICS, clean_values, current, metric_exprs, scored_of
from runlens.session import materialize, run_folder
from runlens.sources.tables import RUN_COLUMNS, run_upload_lines
from runlens.sources.uploads import parse_upload_lines

MIN_SCORE = 2


def screen_uploads_of(lines: DataFrame, tracked: DataFrame, out: str) -> DataFrame:
    """Score uploaded lines against the statistics of ``tracked`` runs and sort them into three tables.

    ``out``/accepted gets the normal runs with all their columns, ``out``/held_back the suspected outliers with score
    and cause, ``out``/quarantine the malformed lines with the reason. Returns the verdict on every parsed line.
    """
    spark = lines.sparkSession
    parsed, malformed = parse_upload_lines(lines)
    scored = score_against(parsed, tracked).withColumn("accepted", F.col("outlier_score") < MIN_SCORE)
    scored = materialize(scored, spark, "screen_run_uploads", "scored")
    scored.where("accepted").select("file_name", "line_no", *RUN_COLUMNS).write.parquet(f"{out}/accepted")
    (scored.where("not accepted").select("file_name", "line_no", *RUN_COLUMNS, "outlier_score", "likely_cause")
     .write.parquet(f"{out}/held_back"))
    malformed.write.parquet(f"{out}/quarantine")
    return scored.select("file_name", "line_no", "run_id", "outlier_score", "likely_cause", "accepted")


def score_against(uploads: DataFrame, tracked: DataFrame) -> DataFrame:
    """``uploads`` with outlier_score and likely_cause, by means, deviations and quartiles of ``tracked`` alone."""
    stats = global_stats(tracked, metric_exprs(["cost_usd", "accuracy", "training_hours"]), [0.25, 0.75])
    marked = clean_values(uploads, [*PROFILE_METRICS, "loss"])
    return scored_of(marked, stats).select(*marked.columns, "outlier_score", "likely_cause")


def screen_run_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Screen uploaded runs against the tracker's statistics: accept normal ones, hold back suspected outliers.

    One row per uploaded run, also where its run_id is repeated or missing. Uploads never enter the statistics, so no
    line changes the score of another.
    """
    tracked = materialize(current(spark, root).select("run_id", *PROFILE_METRICS), spark, "screen_run_uploads", "current_runs")
    return screen_uploads_of(run_upload_lines(spark, root), tracked, run_folder(spark, "screen_run_uploads"))
