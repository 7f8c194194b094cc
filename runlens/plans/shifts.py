"""Lasting changes of a model's results: distances between months, and points where its accuracy moved for good."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.columns import finite_or_null, model_key, month_start, parse_start_time
from runlens.functions.shipping import ship_by_value
from runlens.operators.quantiles import join_on_keys
from runlens.operators.series import with_running_sums
from runlens.operators.versions import current_runs
from runlens.session import materialize
from runlens.sources.tables import training_runs

ship_by_value(__name__)

# Values are summed up in ranges of this width, so that no task holds all values of a large model.
VALUE_RANGE = 1 / 64
SLACK, LIMIT = 0.01, 1.0


def distribution_drift_of(runs: DataFrame, metrics: tuple[str, ...] = ("accuracy", "loss")) -> DataFrame:
    """Distance of each month's values from the month before; see ``model_distribution_drift``.

    Runs are first counted per distinct value. Each count then joins two comparisons, its own month's and the next
    one's, where running sums over both months give the two shares at every value.
    """
    spark = runs.sparkSession
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), finite_or_null(m).alias("value")) for m in metrics])
    keys = ["model_name", "metric"]
    counts = (runs.select(model_key().alias("model_name"), month_start(parse_start_time()).alias("month"), F.inline(pairs))
              .where("month is not null and value is not null")
              .groupBy(*keys, "month", (F.col("value") + 0.0).alias("value")).agg(F.count(F.lit(1)).alias("runs")))
    counts = materialize(counts, spark, "distribution_drift", "counts")
    order = Window.partitionBy(*keys).orderBy("month")
    months = counts.groupBy(*keys, "month").agg(F.sum("runs").alias("n")).select(
        "*", F.lag("month").over(order).alias("prev_month"), F.lag("n").over(order).alias("prev_n"), F.lead("month").over(order).alias("next_month"))
    months = materialize(months, spark, "distribution_drift", "months")

    zero = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("month").alias("start_month"), F.col("runs").alias("now"), zero.alias("before")),
                    F.struct(F.col("next_month").alias("start_month"), zero.alias("now"), F.col("runs").alias("before")))
    compared = (join_on_keys(counts, months.select(*keys, "month", "next_month"), [*keys, "month"])
                .select(*keys, "value", F.inline(sides)).where("start_month is not null")
                .groupBy(*keys, "start_month", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
                .withColumn("range", F.floor(F.col("value") / VALUE_RANGE)))
    compared = materialize(compared, spark, "distribution_drift", "compared")
    summed = with_running_sums(compared, [*keys, "start_month"], "range", "value", {"up_to": "now", "prev_up_to": "before"})
    sizes = months.where("prev_month is not null").select(*keys, F.col("month").alias("start_month"), "prev_month", "n", "prev_n")
    apart = F.abs(F.col("up_to") / F.col("n") - F.col("prev_up_to") / F.col("prev_n"))
    return (join_on_keys(summed, sizes, [*keys, "start_month"])
            .groupBy(*keys, "start_month", "prev_month", F.col("n").alias("runs"), F.col("prev_n").alias("prev_runs"))
            .agg(F.max(apart).alias("distance")))


def model_distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model's accuracy and loss moved from month to month, to tell lasting drift from odd runs.

    The distance is the greatest difference, over all x, between two months' shares of values up to x: 0 for equal
    distributions, 1 for values that do not overlap. A month is compared with the latest earlier one with values.
    """
    return distribution_drift_of(current_runs(training_runs(spark, root)))


CHANGE_POINTS = "run_id string, model_name string, timestamp timestamp_ntz, direction string, level double, since_run_id string"


class Stretch:
    """Runs of one model since its last change point, and how far they moved away from their mean."""

    def __init__(self, accuracy: float) -> None:
        self.total, self.runs = accuracy, 1
        self.moved = {"up": 0.0, "down": 0.0}
        self.since: dict[str, str | None] = {"up": None, "down": None}

    def add(self, run_id: str, accuracy: float) -> tuple[str, float, str] | None:
        """Take in the next run; returns (direction, level, since_run_id) if it is a change point."""
        level = self.total / self.runs
        for direction, step in (("up", accuracy - level - SLACK), ("down", level - accuracy - SLACK)):
            if self.moved[direction] == 0:
                self.since[direction] = run_id
            self.moved[direction] = max(0.0, self.moved[direction] + step)
            if self.moved[direction] > LIMIT:
                return direction, level, self.since[direction]
        self.total += accuracy
        self.runs += 1
        return None


def change_points_of(runs: DataFrame) -> DataFrame:
    """Runs at which accuracy shifted for good; see ``accuracy_change_points``.

    Every step depends on the one before, so a model's runs pass through one task in order. The task reads them as a
    stream of four narrow columns and keeps a few numbers per model, so its memory does not grow with the model.
    """
    accuracy = F.col("accuracy")
    series = (runs.select(model_key().alias("model_name"), parse_start_time().alias("timestamp"), "run_id", "accuracy")
              .where((accuracy >= 0) & (accuracy < 0.999) & F.col("timestamp").isNotNull()))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, model = None, ()
        for batch in batches:
            found = []
            for name, at, run_id, value in zip(batch.column(0).to_pylist(), range(batch.num_rows), batch.column(2).to_pylist(),
                                               batch.column(3).to_pylist()):
                if (name,) != model:
                    stretch, model = None, (name,)
                if stretch is None:
                    stretch = Stretch(value)
                elif change := stretch.add(run_id, value):
                    found.append((at, *change))
                    stretch = None
            held = batch.select(["run_id", "model_name", "timestamp"]).take(pa.array([f[0] for f in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*held.columns, *[pa.array([f[i] for f in found], t) for i, t in ((1, pa.string()), (2, pa.float64()), (3, pa.string()))]],
                names=["run_id", "model_name", "timestamp", "direction", "level", "since_run_id"])

    return (series.repartition("model_name").sortWithinPartitions("model_name", "timestamp", "run_id")
            .mapInArrow(find, CHANGE_POINTS))


def accuracy_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Runs at which a model's accuracy has shifted for good, also by steps too small for the run-to-run drift check.

    Cumulative sums of how far runs lie above and below the mean of their stretch, less a slack of 0.01 each, are kept
    per model in start order. A sum above 1 marks a change point, after which a new stretch begins. ``since_run_id`` is
    the run with which the shift began.
    """
    return change_points_of(current_runs(training_runs(spark, root)))
