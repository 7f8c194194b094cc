"""Human review labels: conflicts between reviews and detector quality measured against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.plans import outliers
from runlens.plans.learned import latest_reviews
from runlens.session import materialize
from runlens.plans.outliers import COMBINED_OUTLIERS_SQL, IQR_OUTLIERS_SQL, PERCENTILE_OUTLIERS_SQL, ZSCORE_OUTLIERS_SQL
from runlens.sources.tables import run_reviews


def review_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Runs reviewed more than once whose reviews disagree on verdict or kind."""
    reviews = run_reviews(spark, root)
    return (reviews.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.size(F.collect_set(F.struct("verdict", "kind"))).alias("_pairs"),
        F.array_sort(F.collect_set("verdict")).alias("verdicts"), F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("last_verdict"))
        .where((F.col("reviews") >= 2) & (F.col("_pairs") > 1))
        .select("run_id", "reviews", "verdicts", "kinds", "last_verdict"))


DETECTOR_NAMES = ["zscore", "iqr", "percentile", "combined"]


def flagged_runs(runs: DataFrame) -> DataFrame:
    """(detector, run_id) for every run each detector flags.

    One statistics pass serves all four detectors, and one pass over the runs evaluates all four
    keep-conditions (the same ones the detector reports use) and explodes the names that hold.
    """
    with_st = runs.select("*", *[c.alias(k) for k, c in outliers.shared_stats(runs).items()])
    conds = {"zscore": outliers.zscore_kept(), "iqr": outliers.fence_kept(),
             "percentile": outliers.percentile_kept(), "combined": outliers.combined_kept(with_st)}
    names = F.filter(F.array(*[F.when(conds[n], F.lit(n)) for n in DETECTOR_NAMES]), lambda x: x.isNotNull())
    return with_st.select(F.explode(names).alias("detector"), "run_id")


def per_detector(labelled: DataFrame, flags: DataFrame) -> DataFrame:
    """Every labelled run once per detector, with ``flagged`` telling whether that detector found it."""
    names = F.array(*[F.lit(n) for n in DETECTOR_NAMES])
    expanded = labelled.select("*", F.explode(names).alias("detector"))
    marks = flags.withColumn("flagged", F.lit(True))
    return expanded.join(marks, ["detector", "run_id"], "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))


def detector_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each detector against the latest review verdict of each run."""
    runs = materialize(outliers.current(spark, root), spark, "detector_evaluation", "current_runs")
    labels = latest_reviews(run_reviews(spark, root)).where(F.col("verdict").isin("anomaly", "normal")).select(
        "run_id", (F.col("verdict") == "anomaly").alias("positive"))
    labelled = runs.select("run_id").join(labels, "run_id")
    rows = per_detector(labelled, flagged_runs(runs))
    pos, flg = F.col("positive"), F.col("flagged")
    agg = rows.groupBy("detector").agg(
        F.count(F.lit(1)).alias("labelled"), F.count(F.when(pos & flg, 1)).alias("tp"),
        F.count(F.when(~pos & flg, 1)).alias("fp"), F.count(F.when(pos & ~flg, 1)).alias("fn"))
    return agg.select("detector", "labelled", "tp", "fp", "fn",
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def detector_recall_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed anomaly kind and detector: labelled runs, runs found, and recall."""
    runs = materialize(outliers.current(spark, root), spark, "detector_recall_by_kind", "current_runs")
    kinds = latest_reviews(run_reviews(spark, root)).where(
        (F.col("verdict") == "anomaly") & F.col("kind").isNotNull()).select("run_id", "kind")
    labelled = runs.select("run_id").join(kinds, "run_id")
    rows = per_detector(labelled, flagged_runs(runs))
    agg = rows.groupBy("kind", "detector").agg(F.count(F.lit(1)).alias("labelled"),
                                                F.count(F.when(F.col("flagged"), 1)).alias("found"))
    return agg.withColumn("recall", F.col("found") / F.col("labelled"))


def detector_consensus(spark: SparkSession, root: str, min_detectors: int = 2) -> DataFrame:
    """Current runs flagged by at least two of the four detectors: a short list for human triage."""
    runs = materialize(outliers.current(spark, root), spark, "detector_consensus", "current_runs")
    per_run = flagged_runs(runs).groupBy("run_id").agg(
        F.array_sort(F.collect_set("detector")).alias("detectors"))
    return (per_run.withColumn("n_detectors", F.size("detectors"))
            .where(F.col("n_detectors") >= min_detectors).select("run_id", "n_detectors", "detectors"))


# ---------------------------------------------------------------- DuckDB statements of the same results (for the tests)

REVIEW_LABEL_CONFLICTS_SQL = """
SELECT run_id, count(*) AS reviews, list_sort(list(DISTINCT verdict)) AS verdicts,
       coalesce(list_sort(list(DISTINCT kind) FILTER (WHERE kind IS NOT NULL)), []) AS kinds,
       arg_max(verdict, (reviewed_at, review_id)) AS last_verdict
FROM run_reviews GROUP BY run_id
HAVING count(*) >= 2 AND count(DISTINCT (verdict, coalesce(kind, '<null>'))) > 1
"""

_LABELS_SQL = """
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY reviewed_at DESC, review_id DESC) AS rk
           FROM run_reviews) WHERE rk = 1),
runs AS (SELECT DISTINCT run_id FROM training_runs),
flags AS (SELECT 'zscore' AS detector, run_id FROM ({z})
          UNION ALL SELECT 'iqr', run_id FROM ({i})
          UNION ALL SELECT 'percentile', run_id FROM ({p})
          UNION ALL SELECT 'combined', run_id FROM ({c})),
dets AS (SELECT unnest(['zscore', 'iqr', 'percentile', 'combined']) AS detector)
""".format(z=ZSCORE_OUTLIERS_SQL, i=IQR_OUTLIERS_SQL, p=PERCENTILE_OUTLIERS_SQL, c=COMBINED_OUTLIERS_SQL)

DETECTOR_EVALUATION_SQL = "WITH " + _LABELS_SQL + """,
lab AS (SELECT run_id, verdict = 'anomaly' AS positive FROM latest JOIN runs USING (run_id) WHERE verdict IN ('anomaly', 'normal')),
x AS (SELECT d.detector, l.run_id, l.positive, f.run_id IS NOT NULL AS flagged
      FROM dets d CROSS JOIN lab l LEFT JOIN flags f ON f.detector = d.detector AND f.run_id = l.run_id),
a AS (SELECT detector, count(*) AS labelled, count(*) FILTER (WHERE positive AND flagged) AS tp,
             count(*) FILTER (WHERE NOT positive AND flagged) AS fp, count(*) FILTER (WHERE positive AND NOT flagged) AS fn
      FROM x GROUP BY detector)
SELECT detector, labelled, tp, fp, fn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM a
"""

DETECTOR_RECALL_BY_KIND_SQL = "WITH " + _LABELS_SQL + """,
lab AS (SELECT run_id, kind FROM latest JOIN runs USING (run_id) WHERE verdict = 'anomaly' AND kind IS NOT NULL),
x AS (SELECT l.kind, d.detector, f.run_id IS NOT NULL AS flagged
      FROM dets d CROSS JOIN lab l LEFT JOIN flags f ON f.detector = d.detector AND f.run_id = l.run_id)
SELECT kind, detector, count(*) AS labelled, count(*) FILTER (WHERE flagged) AS found,
       count(*) FILTER (WHERE flagged) / count(*) AS recall
FROM x GROUP BY kind, detector
"""

DETECTOR_CONSENSUS_SQL = "WITH " + _LABELS_SQL + """
SELECT run_id, count(DISTINCT detector) AS n_detectors, list_sort(list(DISTINCT detector)) AS detectors
FROM flags GROUP BY run_id HAVING count(DISTINCT detector) >= 2
"""
