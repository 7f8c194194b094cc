"""Jobs over the timing reports of finished training epochs (``run_epochs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.sources.tables import run_epochs


def metric_epoch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose reported epochs skip values between their first and last, to catch dropped reports.

    Reports are first reduced to one row per run and epoch, so a run's window holds its epochs only.
    """
    epochs = run_epochs(spark, root).select("run_id", "epoch").distinct()
    skipped = F.col("epoch") - F.lag("epoch").over(Window.partitionBy("run_id").orderBy("epoch")) - 1
    return (epochs.withColumn("skipped", F.coalesce(skipped, F.lit(0)).cast("long")).groupBy("run_id")
            .agg(F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"), F.sum("skipped").alias("missing_epochs"),
                 F.count(F.when(F.col("skipped") > 0, 1)).alias("gaps"), F.max("skipped").alias("longest_gap"))
            .where(F.col("missing_epochs") > 0))


def training_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Steps per second of each run, with its slowest epoch, to find slow and stalled jobs.

    Reports without steps, or that end no later than they start, are left out.
    """
    reports = run_epochs(spark, root).select("report_id", "run_id", "epoch", "steps", "started_at", "finished_at").distinct()
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6)
    timed = reports.withColumn("seconds", seconds).where(F.col("steps").isNotNull() & (F.col("seconds") > 0))
    slowest = F.min(F.struct((F.col("steps") / F.col("seconds")).alias("rate"), F.col("epoch").alias("epoch")))
    return (timed.groupBy("run_id").agg(F.count(F.lit(1)).alias("reports"), F.sum("steps").alias("total_steps"),
                                        F.sum("seconds").alias("total_seconds"), slowest.alias("slowest"))
            .select("run_id", "reports", "total_steps", "total_seconds", (F.col("total_steps") / F.col("total_seconds")).alias("steps_per_second"),
                    F.col("slowest.rate").alias("slowest_rate"), F.col("slowest.epoch").alias("slowest_epoch")))


# ---------------------------------------------------------------- DuckDB statements of the same results (for the tests)

METRIC_EPOCH_GAPS_SQL = """
WITH e AS (SELECT DISTINCT run_id, epoch FROM run_epochs),
g AS (SELECT run_id, epoch, coalesce(epoch - lag(epoch) OVER (PARTITION BY run_id ORDER BY epoch) - 1, 0) AS skipped FROM e)
SELECT run_id, min(epoch) AS first_epoch, max(epoch) AS last_epoch, CAST(max(epoch) - min(epoch) + 1 - count(*) AS BIGINT) AS missing_epochs,
       count(*) FILTER (WHERE skipped > 0) AS gaps, CAST(max(skipped) AS BIGINT) AS longest_gap
FROM g GROUP BY run_id HAVING max(epoch) - min(epoch) + 1 > count(*)
"""

TRAINING_THROUGHPUT_SQL = """
WITH r AS (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
           FROM (SELECT DISTINCT report_id, run_id, epoch, steps, started_at, finished_at FROM run_epochs)
           WHERE steps IS NOT NULL AND finished_at > started_at)
SELECT run_id, count(*) AS reports, CAST(sum(steps) AS BIGINT) AS total_steps, sum(seconds) AS total_seconds,
       sum(steps) / sum(seconds) AS steps_per_second, min(steps / seconds) AS slowest_rate,
       arg_min(epoch, (steps / seconds, epoch)) AS slowest_epoch
FROM r GROUP BY run_id
"""
