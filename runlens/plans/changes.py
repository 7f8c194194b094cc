"""What changed between the reported versions of a run, and which version a reviewer saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.sources.tables import RUN_FIELDS, run_reviews, training_runs

COMPARED = [*RUN_FIELDS[1:], ("status", T.StringType())]
COMPARED_NAMES = [name for name, _ in COMPARED]


def run_change_log_of(reports: DataFrame) -> DataFrame:
    """One row per version and field that differs from the version before; see ``run_change_log``.

    Copies of a version have nothing to tell apart, so they need not be removed first.
    """
    versions = Window.partitionBy("run_id").orderBy("ingested_at")
    before = F.lag(F.struct(*COMPARED_NAMES)).over(versions)

    def change(name: str, dtype: T.DataType) -> Column:
        old, new = F.col(f"_before.{name}"), F.col(name)
        text, none = isinstance(dtype, T.StringType), F.lit(None)
        pair = (old, new, none, none) if text else (none, none, old, new)
        values = [c.cast(t).alias(n) for c, t, n in zip(pair, ("string", "string", "double", "double"),
                                                        ("old_text", "new_text", "old_number", "new_number"))]
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(name).alias("field"), *values))

    changes = F.array_compact(F.array(*[change(*field) for field in COMPARED]))
    return (reports.select("run_id", "ingested_at", *COMPARED_NAMES).withColumn("_before", before)
            .where(F.col("_before").isNotNull()).select("run_id", "ingested_at", F.inline(changes)))


def run_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of run reports: every value that changed from one version of a run to the next.

    Text values and numbers have columns of their own. NULL equals NULL and NaN equals NaN, but they differ from
    each other; text is compared exactly.
    """
    return run_change_log_of(training_runs(spark, root))


def reviewed_versions_of(reviews: DataFrame, reports: DataFrame) -> DataFrame:
    """The version of a run that was current at each review; see ``reviewed_versions``.

    Reviews and versions of a run are put in one time order, in which each review follows the version it is about.
    That takes one shuffle and no join of reviews with versions, whatever the number of either.
    """
    seen_columns = F.struct(F.col("ingested_at").alias("at"), *COMPARED_NAMES)
    versions = (reports.join(reviews.select("run_id").distinct(), "run_id", "left_semi")
                .select("run_id", F.col("ingested_at").alias("at"), seen_columns.alias("version")))
    events = versions.unionByName(reviews.select(
        "run_id", F.col("reviewed_at").alias("at"), F.struct("review_id", "verdict").alias("review")), allowMissingColumns=True)
    # At equal times versions come first, and copies of a version lie together.
    order = Window.partitionBy("run_id").orderBy("at", F.col("review").isNotNull())
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    new = F.col("version").isNotNull() & ~F.col("version.at").eqNullSafe(F.lag("version.at").over(order))
    numbered = events.withColumn("new", new.cast("long"))
    # A review between copies of one version is impossible, but one between two versions hides the first from lag.
    placed = numbered.select("run_id", "review", F.last("version", True).over(so_far).alias("seen"),
                             F.last("version", True).over(whole).alias("latest"),
                             (F.sum("new").over(whole) - F.sum("new").over(so_far)).alias("later_versions"))
    values = [F.struct(*[F.col(f"{v}.{name}") for name in COMPARED_NAMES]) for v in ("seen", "latest")]
    return placed.where(F.col("review").isNotNull()).select(
        "review.review_id", "run_id", "review.verdict", F.col("seen.at").alias("version_at"), "seen.status", "seen.accuracy",
        "seen.cost_usd", "later_versions", F.when(F.col("seen").isNotNull(), ~values[0].eqNullSafe(values[1])).alias("changed"))


def reviewed_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version of a run that each reviewer saw, and whether it has changed since, to find reviews to do again.

    One row per review. Without a version from before the review, the columns about it are NULL.
    """
    return reviewed_versions_of(run_reviews(spark, root), training_runs(spark, root))


_COMPARED_SQL = ", ".join(COMPARED_NAMES)

RUN_CHANGE_LOG_SQL = f"""
WITH versions AS (SELECT DISTINCT ON (run_id, ingested_at) run_id, ingested_at, {_COMPARED_SQL} FROM training_runs),
pairs AS (SELECT a.*, b AS old FROM versions a ASOF JOIN versions b ON a.run_id = b.run_id AND a.ingested_at > b.ingested_at)
""" + " UNION ALL ".join(
    f"SELECT run_id, ingested_at, '{name}' AS field, " + (
        f"old.{name} AS old_text, {name} AS new_text, CAST(NULL AS DOUBLE) AS old_number, CAST(NULL AS DOUBLE) AS new_number"
        if isinstance(dtype, T.StringType) else
        f"CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(old.{name} AS DOUBLE), CAST({name} AS DOUBLE)")
    + f" FROM pairs WHERE old.{name} IS DISTINCT FROM {name}" for name, dtype in COMPARED)

REVIEWED_VERSIONS_SQL = f"""
WITH versions AS (SELECT DISTINCT ON (run_id, ingested_at) run_id, ingested_at, ROW({_COMPARED_SQL}) AS held, status, accuracy, cost_usd
                  FROM training_runs),
latest AS (SELECT run_id, max_by(held, ingested_at) AS newest FROM versions GROUP BY run_id),
later AS (SELECT review_id, count(*) AS n FROM run_reviews r JOIN versions v ON r.run_id = v.run_id AND v.ingested_at > r.reviewed_at
          GROUP BY review_id)
SELECT r.review_id, r.run_id, r.verdict, v.ingested_at AS version_at, v.status, v.accuracy, v.cost_usd,
       coalesce(later.n, 0) AS later_versions, CASE WHEN v.run_id IS NOT NULL THEN v.held IS DISTINCT FROM newest END AS changed
FROM run_reviews r ASOF LEFT JOIN versions v ON r.run_id = v.run_id AND r.reviewed_at >= v.ingested_at
LEFT JOIN latest ON r.run_id = latest.run_id LEFT JOIN later ON r.review_id = later.review_id
"""
