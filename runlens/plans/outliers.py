"""Outlier analyses of training runs: profiles, z-score, Tukey fences, percentiles, rules, scores.

Each analysis exists twice: a function over a DataFrame of current runs (``*_of``), for reuse in
pipelines and streams, and a job ``(spark, root)`` that reads ``training_runs`` from the folder
``root`` and takes the latest version of every run first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import any_true, nan_to_null, round_half_away, yes_no
from runlens.operators.detect import add_zscores, fences, global_stats, with_stats, zscore
from runlens.operators.quantiles import metric_summary, qcol
from runlens.operators.score import first_cause, score
from runlens.operators.versions import current_runs as latest_versions
from runlens.session import materialize
from runlens.sources.tables import training_runs

PROFILE_METRICS = ["cost_usd", "accuracy", "training_hours", "dataset_size"]
FENCE_METRICS = ["cost_usd", "training_hours", "dataset_size"]
# Output decimals of profile statistics: accuracy keeps 4 places, every other metric 2.
PROFILE_PLACES = {"cost_usd": 2, "accuracy": 4, "training_hours": 2, "dataset_size": 2}
ZSCORE_NAMES = {"cost_usd": "cost_zscore", "accuracy": "acc_zscore",
                "training_hours": "hours_zscore", "dataset_size": "ds_zscore"}
FENCE_NAMES = {"cost_usd": "cost_outlier", "training_hours": "hours_outlier",
               "dataset_size": "dataset_outlier"}
EXTREME_NAMES = {"cost_usd": "cost_extreme", "accuracy": "acc_extreme",
                 "training_hours": "hours_extreme", "dataset_size": "dataset_extreme"}
Z_THRESHOLD = 3.0


def metric_exprs(names: list[str]) -> dict[str, Column]:
    """Metrics as DOUBLE with NaN read as NULL."""
    return {m: nan_to_null(m) for m in names}


def clean_values(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace NaN by NULL in the named floating-point columns; integer columns hold no NaN."""
    floating = [m for m in names if df.schema[m].dataType.typeName() in ("double", "float")]
    return df.withColumns({m: nan_to_null(m).cast(df.schema[m].dataType) for m in floating})


def domain_rules() -> dict[str, Column]:
    """Fixed-threshold checks on a run's reported values."""
    return {
        "perfect_accuracy_flag": F.col("accuracy") >= 0.999,
        "negative_accuracy_flag": F.col("accuracy") < 0,
        "tiny_dataset_flag": F.col("dataset_size") < 100,
        "high_cost_flag": F.col("cost_usd") > 1500,
        "long_training_flag": F.col("training_hours") > 100,
    }


def cause_rules() -> list[tuple[str, Column]]:
    """Cause labels in priority order; the first condition that holds names the cause."""
    return [
        ("logging_bug", F.col("accuracy") < 0),
        ("data_leakage", (F.col("accuracy") >= 0.999) & (F.col("loss") < 0.01)),
        ("runaway_cost", F.col("cost_usd") > 1500),
        ("long_training", F.col("training_hours") > 100),
        ("tiny_dataset", F.col("dataset_size") < 100),
    ]


def current(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every run, NaN metrics read as NULL."""
    return clean_values(latest_versions(training_runs(spark, root)), PROFILE_METRICS + ["loss"])


def current_once(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``current`` with the named columns (else names and metrics), stored in the shared work folder.

    For jobs that pass over the runs more than once: the raw reports are read and reduced a single time.
    """
    kept = columns or ("run_id", "model_name", *PROFILE_METRICS, "loss")
    return materialize(current(spark, root).select(*kept), spark, "current_runs", "runs")


# ---------------------------------------------------------------- profiles

def profile_of(runs: DataFrame, probs: list[float], names: list[str]) -> DataFrame:
    """One row per metric: cnt, mean, stddev, min_val, max_val and quantiles, rounded for output."""
    summary = metric_summary(runs, metric_exprs(PROFILE_METRICS), probs=probs)

    def rnd(c: Column) -> Column:
        out = None
        for metric, places in PROFILE_PLACES.items():
            cond = F.col("metric") == metric
            out = F.when(cond, round_half_away(c, places)) if out is None else out.when(cond, round_half_away(c, places))
        return out

    return summary.select(
        "metric", "cnt", rnd(F.col("mean")).alias("mean"), rnd(F.col("stddev")).alias("stddev"),
        "min_val", "max_val", *[rnd(F.col(qcol(p))).alias(n) for p, n in zip(probs, names)])


def profile_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min, max and exact quartiles of four run metrics, one row each."""
    return profile_of(current_once(spark, root), [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def profile_median(spark: SparkSession, root: str) -> DataFrame:
    """As ``profile_quartiles`` with the median as the only quantile."""
    return profile_of(current_once(spark, root), [0.5], ["median"])


# ---------------------------------------------------------------- z-score

SHARED_PROBS = [0.01, 0.25, 0.75, 0.99]


def shared_stats(runs: DataFrame) -> dict:
    """Every global statistic the z-score, fence, percentile and combined detectors need, in one pass."""
    return global_stats(runs, metric_exprs(PROFILE_METRICS), SHARED_PROBS)


def zscore_kept(threshold: float = Z_THRESHOLD) -> Column:
    """Keep-condition of the z-score detector over a frame carrying the attached statistics."""
    return any_true([zscore(e, F.col(f"{m}__mean"), F.col(f"{m}__stddev")) > threshold
                     for m, e in metric_exprs(PROFILE_METRICS).items()])


def fence_kept(k: float = 1.5) -> Column:
    """Keep-condition of the Tukey-fence detector over a frame carrying the attached statistics."""
    conds = []
    for m, e in metric_exprs(FENCE_METRICS).items():
        lo, hi = fences(F.col(f"{m}__{qcol(0.25)}"), F.col(f"{m}__{qcol(0.75)}"), k)
        conds.append((e < lo) | (e > hi))
    return any_true(conds)


def percentile_kept(lower: float = 0.01, upper: float = 0.99) -> Column:
    """Keep-condition of the percentile detector over a frame carrying the attached statistics."""
    return any_true([(e < F.col(f"{m}__{qcol(lower)}")) | (e > F.col(f"{m}__{qcol(upper)}"))
                     for m, e in metric_exprs(PROFILE_METRICS).items()])


def combined_kept(s: DataFrame, min_score: int = 2) -> Column:
    """Keep-condition of the combined report: at least ``min_score`` of the ten flags."""
    return score(score_conditions(s)) >= min_score


def zscore_outliers_of(runs: DataFrame, threshold: float = Z_THRESHOLD, stats: dict | None = None) -> DataFrame:
    """Runs with unrounded |z| > threshold on any of four metrics, worst cost z first."""
    z = add_zscores(runs, metric_exprs(PROFILE_METRICS), ZSCORE_NAMES, stats=stats)
    kept = z.where(any_true([F.col(n) > threshold for n in ZSCORE_NAMES.values()]))
    return kept.select(
        "run_id", "model_name", "cost_usd", "accuracy", "training_hours", "dataset_size",
        *[round_half_away(F.col(n), 2).alias(n) for n in ZSCORE_NAMES.values()],
    ).orderBy(F.col("cost_zscore").desc_nulls_last(), F.col("run_id"))


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose absolute z-score exceeds 3 on cost, accuracy, hours or dataset size."""
    return zscore_outliers_of(current_once(spark, root))


# ---------------------------------------------------------------- Tukey fences

def iqr_bounds_of(runs: DataFrame, k: float = 1.5) -> DataFrame:
    summary = metric_summary(runs, metric_exprs(FENCE_METRICS), probs=[0.25, 0.75])
    q1, q3 = F.col(qcol(0.25)), F.col(qcol(0.75))
    lo, hi = fences(q1, q3, k)
    return summary.select("metric", q1.alias("q1"), q3.alias("q3"), lo.alias("lower_fence"),
                          hi.alias("upper_fence"))


def iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lower and upper Tukey fences (k = 1.5) of cost, training hours and dataset size."""
    return iqr_bounds_of(current_once(spark, root))


def iqr_outliers_of(runs: DataFrame, k: float = 1.5, stats: dict | None = None) -> DataFrame:
    metrics = metric_exprs(FENCE_METRICS)
    s = with_stats(runs, metrics, probs=[0.25, 0.75], stats=stats)
    flags = {}
    for m, expr in metrics.items():
        lo, hi = fences(F.col(f"{m}__{qcol(0.25)}"), F.col(f"{m}__{qcol(0.75)}"), k)
        flags[FENCE_NAMES[m]] = (expr < lo) | (expr > hi)
    kept = s.where(any_true(list(flags.values())))
    return kept.select("run_id", "model_name", "cost_usd", "training_hours", "dataset_size",
                       *[yes_no(c).alias(n) for n, c in flags.items()]
                       ).orderBy(F.col("cost_usd").desc_nulls_last(), F.col("run_id"))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs outside the Tukey fences on cost, training hours or dataset size."""
    return iqr_outliers_of(current_once(spark, root))


# ---------------------------------------------------------------- percentile cut-offs

def percentile_bounds_of(runs: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    summary = metric_summary(runs, metric_exprs(PROFILE_METRICS), probs=[lower, upper])
    return summary.select("metric", F.col(qcol(lower)).alias("p01"), F.col(qcol(upper)).alias("p99"))


def percentile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact 1st and 99th percentile of four run metrics."""
    return percentile_bounds_of(current_once(spark, root))


def percentile_outliers_of(runs: DataFrame, lower: float = 0.01, upper: float = 0.99,
                           stats: dict | None = None) -> DataFrame:
    metrics = metric_exprs(PROFILE_METRICS)
    s = with_stats(runs, metrics, probs=[lower, upper], stats=stats)
    flags = {EXTREME_NAMES[m]: (e < F.col(f"{m}__{qcol(lower)}")) | (e > F.col(f"{m}__{qcol(upper)}"))
             for m, e in metrics.items()}
    kept = s.where(any_true(list(flags.values())))
    return kept.select("run_id", "model_name", *PROFILE_METRICS,
                       *[yes_no(c).alias(n) for n, c in flags.items()]).orderBy("run_id")


def percentile_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs strictly below the 1st or above the 99th percentile on any of four metrics."""
    return percentile_outliers_of(current_once(spark, root))


def approx_quantiles_of(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    summary = metric_summary(runs, metric_exprs(PROFILE_METRICS), probs=probs, exact=False,
                             accuracy=accuracy)
    names = ["p01", "p25", "p50", "p75", "p99"]
    return summary.select("metric", *[F.col(qcol(p)).alias(n) for p, n in zip(probs, names)])


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantiles (rank error at most n/10000) of four run metrics, in a single pass."""
    return approx_quantiles_of(current(spark, root))


def approx_percentile_outliers_of(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    metrics = metric_exprs(PROFILE_METRICS)
    s = with_stats(runs, metrics, probs=[0.01, 0.99], exact=False)
    pairs = [(m, (e < F.col(f"{m}__{qcol(0.01)}")) | (e > F.col(f"{m}__{qcol(0.99)}")))
             for m, e in sorted(metrics.items())]
    arr = F.filter(F.array(*[F.when(c, F.lit(m)) for m, c in pairs]), lambda x: x.isNotNull())
    return s.select("run_id", arr.alias("flagged")).where(F.size("flagged") > 0)


def approx_percentile_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Percentile outliers against sketch cut-offs; lists the metrics each run is extreme on."""
    return approx_percentile_outliers_of(current_once(spark, root))


# ---------------------------------------------------------------- rules, scores, causes

def rule_flags_of(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", *[F.when(c, 1).otherwise(0).cast("int").alias(n)
                                   for n, c in domain_rules().items()])


def rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Five fixed-threshold checks per run, each 0 or 1."""
    return rule_flags_of(current(spark, root))


def score_conditions(s: DataFrame) -> list[Column]:
    """The ten scored conditions over a frame carrying the attached statistics."""
    zc = [zscore(F.col(m), F.col(f"{m}__mean"), F.col(f"{m}__stddev")) > Z_THRESHOLD
          for m in ["cost_usd", "accuracy", "training_hours"]]
    upper = [F.col(m) > fences(F.col(f"{m}__{qcol(0.25)}"), F.col(f"{m}__{qcol(0.75)}"))[1]
             for m in ["cost_usd", "training_hours"]]
    return zc + upper + list(domain_rules().values())


def scored_of(runs: DataFrame, stats: dict | None = None) -> DataFrame:
    """Every run with ``outlier_score`` (ten flags) and ``likely_cause``."""
    s = with_stats(runs, metric_exprs(["cost_usd", "accuracy", "training_hours"]), probs=[0.25, 0.75], stats=stats)
    return s.withColumns({"outlier_score": score(score_conditions(s)),
                          "likely_cause": first_cause(cause_rules())})


def outlier_score(spark: SparkSession, root: str) -> DataFrame:
    """Sum of three z-score, two upper-fence and five rule flags for every run."""
    return scored_of(current_once(spark, root)).select("run_id", "outlier_score")


def likely_cause(spark: SparkSession, root: str) -> DataFrame:
    """First matching cause rule for every run, or NULL."""
    return current(spark, root).select("run_id", first_cause(cause_rules()).alias("likely_cause"))


COMBINED_COLUMNS = ["run_id", "model_name", "cost_usd", "accuracy", "loss", "training_hours",
                    "dataset_size", "outlier_score", "likely_cause"]


def combined_outliers_of(runs: DataFrame, min_score: int = 2, stats: dict | None = None) -> DataFrame:
    return (scored_of(runs, stats).where(F.col("outlier_score") >= min_score).select(*COMBINED_COLUMNS)
            .orderBy(F.col("outlier_score").desc(), F.col("run_id")))


def combined_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs scoring at least 2 of ten flags, with their likely cause, worst first."""
    return combined_outliers_of(current_once(spark, root))


def combined_top30(spark: SparkSession, root: str) -> DataFrame:
    """The first 30 rows of the combined report (a top-k: planned as TakeOrderedAndProject)."""
    return combined_outliers_of(current_once(spark, root)).limit(30)


# ---------------------------------------------------------------- DuckDB statements of the same results (for the tests)
# Independent statements of the same results over views named after the tables, used by the tests.

CURRENT_RUNS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank
    FROM training_runs) WHERE version_rank = 1),
cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(cost_usd) THEN NULL ELSE cost_usd END AS cost_usd,
    CASE WHEN isnan(accuracy) THEN NULL ELSE accuracy END AS accuracy,
    CASE WHEN isnan(training_hours) THEN NULL ELSE training_hours END AS training_hours,
    CASE WHEN isnan(loss) THEN NULL ELSE loss END AS loss)
  FROM latest)
"""

PROFILE_QUARTILES_SQL = CURRENT_RUNS_SQL + """,
long AS (
  SELECT 'cost_usd' AS metric, cost_usd AS v, 2 AS places FROM cur
  UNION ALL SELECT 'accuracy', accuracy, 4 FROM cur
  UNION ALL SELECT 'training_hours', training_hours, 2 FROM cur
  UNION ALL SELECT 'dataset_size', CAST(dataset_size AS DOUBLE), 2 FROM cur),
agg AS (
  SELECT metric, any_value(places) AS places, count(v) AS cnt, avg(v) AS mean, stddev_samp(v) AS sd,
         min(v) AS min_val, max(v) AS max_val, list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS xs
  FROM long GROUP BY metric)
SELECT metric, cnt, round(mean, places) AS mean, round(sd, places) AS stddev, min_val, max_val,
       round(xs[CAST(ceil(0.25 * cnt) AS BIGINT)], places) AS p25,
       round(xs[CAST(ceil(0.5 * cnt) AS BIGINT)], places) AS p50,
       round(xs[CAST(ceil(0.75 * cnt) AS BIGINT)], places) AS p75
FROM agg
"""

PROFILE_MEDIAN_SQL = ("SELECT metric, cnt, mean, stddev, min_val, max_val, p50 AS median FROM ("
                      + PROFILE_QUARTILES_SQL + ")")

ZSCORE_OUTLIERS_SQL = CURRENT_RUNS_SQL + """,
s AS (SELECT avg(cost_usd) mc, stddev_samp(cost_usd) sc, avg(accuracy) ma, stddev_samp(accuracy) sa,
             avg(training_hours) mh, stddev_samp(training_hours) sh,
             avg(CAST(dataset_size AS DOUBLE)) md, stddev_samp(CAST(dataset_size AS DOUBLE)) sd FROM cur),
z AS (SELECT cur.run_id, cur.model_name, cur.cost_usd, cur.accuracy, cur.training_hours, cur.dataset_size,
             abs(cost_usd - mc) / nullif(sc, 0) AS zc, abs(accuracy - ma) / nullif(sa, 0) AS za,
             abs(training_hours - mh) / nullif(sh, 0) AS zh, abs(dataset_size - md) / nullif(sd, 0) AS zd
      FROM cur, s)
SELECT run_id, model_name, cost_usd, accuracy, training_hours, dataset_size,
       round(zc, 2) AS cost_zscore, round(za, 2) AS acc_zscore, round(zh, 2) AS hours_zscore,
       round(zd, 2) AS ds_zscore
FROM z WHERE zc > 3 OR za > 3 OR zh > 3 OR zd > 3
ORDER BY cost_zscore DESC NULLS LAST, run_id
"""

_FENCE_STATS_SQL = """,
q AS (
  SELECT list_sort(list(cost_usd) FILTER (WHERE cost_usd IS NOT NULL)) AS xc, count(cost_usd) AS nc,
         list_sort(list(training_hours) FILTER (WHERE training_hours IS NOT NULL)) AS xh, count(training_hours) AS nh,
         list_sort(list(CAST(dataset_size AS DOUBLE)) FILTER (WHERE dataset_size IS NOT NULL)) AS xd, count(dataset_size) AS nd
  FROM cur),
b AS (
  SELECT xc[CAST(ceil(0.25 * nc) AS BIGINT)] AS c1, xc[CAST(ceil(0.75 * nc) AS BIGINT)] AS c3,
         xh[CAST(ceil(0.25 * nh) AS BIGINT)] AS h1, xh[CAST(ceil(0.75 * nh) AS BIGINT)] AS h3,
         xd[CAST(ceil(0.25 * nd) AS BIGINT)] AS d1, xd[CAST(ceil(0.75 * nd) AS BIGINT)] AS d3 FROM q)
"""

IQR_BOUNDS_SQL = CURRENT_RUNS_SQL + _FENCE_STATS_SQL + """
SELECT 'cost_usd' AS metric, c1 AS q1, c3 AS q3, c1 - 1.5 * (c3 - c1) AS lower_fence, c3 + 1.5 * (c3 - c1) AS upper_fence FROM b
UNION ALL SELECT 'training_hours', h1, h3, h1 - 1.5 * (h3 - h1), h3 + 1.5 * (h3 - h1) FROM b
UNION ALL SELECT 'dataset_size', d1, d3, d1 - 1.5 * (d3 - d1), d3 + 1.5 * (d3 - d1) FROM b
"""

IQR_OUTLIERS_SQL = CURRENT_RUNS_SQL + _FENCE_STATS_SQL + """,
f AS (
  SELECT cur.*, coalesce(cost_usd < c1 - 1.5 * (c3 - c1) OR cost_usd > c3 + 1.5 * (c3 - c1), false) AS fc,
         coalesce(training_hours < h1 - 1.5 * (h3 - h1) OR training_hours > h3 + 1.5 * (h3 - h1), false) AS fh,
         coalesce(dataset_size < d1 - 1.5 * (d3 - d1) OR dataset_size > d3 + 1.5 * (d3 - d1), false) AS fd
  FROM cur, b)
SELECT run_id, model_name, cost_usd, training_hours, dataset_size,
       CASE WHEN fc THEN 'YES' ELSE 'no' END AS cost_outlier,
       CASE WHEN fh THEN 'YES' ELSE 'no' END AS hours_outlier,
       CASE WHEN fd THEN 'YES' ELSE 'no' END AS dataset_outlier
FROM f WHERE fc OR fh OR fd ORDER BY cost_usd DESC NULLS LAST, run_id
"""

_PCT_STATS_SQL = """,
long AS (
  SELECT 'cost_usd' AS metric, cost_usd AS v FROM cur
  UNION ALL SELECT 'accuracy', accuracy FROM cur
  UNION ALL SELECT 'training_hours', training_hours FROM cur
  UNION ALL SELECT 'dataset_size', CAST(dataset_size AS DOUBLE) FROM cur),
agg AS (SELECT metric, count(v) AS n, list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS xs FROM long GROUP BY metric),
pb AS (SELECT metric, xs[CAST(ceil(0.01 * n) AS BIGINT)] AS p01, xs[CAST(ceil(0.99 * n) AS BIGINT)] AS p99 FROM agg)
"""

PERCENTILE_BOUNDS_SQL = CURRENT_RUNS_SQL + _PCT_STATS_SQL + "SELECT metric, p01, p99 FROM pb"

PERCENTILE_OUTLIERS_SQL = CURRENT_RUNS_SQL + _PCT_STATS_SQL + """,
w AS (SELECT max(p01) FILTER (WHERE metric = 'cost_usd') AS c1, max(p99) FILTER (WHERE metric = 'cost_usd') AS c9,
             max(p01) FILTER (WHERE metric = 'accuracy') AS a1, max(p99) FILTER (WHERE metric = 'accuracy') AS a9,
             max(p01) FILTER (WHERE metric = 'training_hours') AS h1, max(p99) FILTER (WHERE metric = 'training_hours') AS h9,
             max(p01) FILTER (WHERE metric = 'dataset_size') AS d1, max(p99) FILTER (WHERE metric = 'dataset_size') AS d9 FROM pb),
f AS (SELECT cur.*, coalesce(cost_usd < c1 OR cost_usd > c9, false) AS fc, coalesce(accuracy < a1 OR accuracy > a9, false) AS fa,
             coalesce(training_hours < h1 OR training_hours > h9, false) AS fh,
             coalesce(dataset_size < d1 OR dataset_size > d9, false) AS fd FROM cur, w)
SELECT run_id, model_name, cost_usd, accuracy, training_hours, dataset_size,
       CASE WHEN fc THEN 'YES' ELSE 'no' END AS cost_extreme, CASE WHEN fa THEN 'YES' ELSE 'no' END AS acc_extreme,
       CASE WHEN fh THEN 'YES' ELSE 'no' END AS hours_extreme, CASE WHEN fd THEN 'YES' ELSE 'no' END AS dataset_extreme
FROM f WHERE fc OR fa OR fh OR fd ORDER BY run_id
"""

RULE_FLAGS_SQL = CURRENT_RUNS_SQL + """
SELECT run_id,
  CASE WHEN accuracy >= 0.999 THEN 1 ELSE 0 END AS perfect_accuracy_flag,
  CASE WHEN accuracy < 0 THEN 1 ELSE 0 END AS negative_accuracy_flag,
  CASE WHEN dataset_size < 100 THEN 1 ELSE 0 END AS tiny_dataset_flag,
  CASE WHEN cost_usd > 1500 THEN 1 ELSE 0 END AS high_cost_flag,
  CASE WHEN training_hours > 100 THEN 1 ELSE 0 END AS long_training_flag
FROM cur
"""

_SCORED_SQL = CURRENT_RUNS_SQL + """,
s AS (SELECT avg(cost_usd) mc, stddev_samp(cost_usd) sc, avg(accuracy) ma, stddev_samp(accuracy) sa,
             avg(training_hours) mh, stddev_samp(training_hours) sh,
             list_sort(list(cost_usd) FILTER (WHERE cost_usd IS NOT NULL)) AS xc, count(cost_usd) AS nc,
             list_sort(list(training_hours) FILTER (WHERE training_hours IS NOT NULL)) AS xh, count(training_hours) AS nh
      FROM cur),
b AS (SELECT *, xc[CAST(ceil(0.25 * nc) AS BIGINT)] AS c1, xc[CAST(ceil(0.75 * nc) AS BIGINT)] AS c3,
             xh[CAST(ceil(0.25 * nh) AS BIGINT)] AS h1, xh[CAST(ceil(0.75 * nh) AS BIGINT)] AS h3 FROM s),
scored AS (
  SELECT cur.*,
    CAST((CASE WHEN abs(cost_usd - mc) / nullif(sc, 0) > 3 THEN 1 ELSE 0 END)
       + (CASE WHEN abs(accuracy - ma) / nullif(sa, 0) > 3 THEN 1 ELSE 0 END)
       + (CASE WHEN abs(training_hours - mh) / nullif(sh, 0) > 3 THEN 1 ELSE 0 END)
       + (CASE WHEN cost_usd > c3 + 1.5 * (c3 - c1) THEN 1 ELSE 0 END)
       + (CASE WHEN training_hours > h3 + 1.5 * (h3 - h1) THEN 1 ELSE 0 END)
       + (CASE WHEN accuracy >= 0.999 THEN 1 ELSE 0 END)
       + (CASE WHEN accuracy < 0 THEN 1 ELSE 0 END)
       + (CASE WHEN dataset_size < 100 THEN 1 ELSE 0 END)
       + (CASE WHEN cost_usd > 1500 THEN 1 ELSE 0 END)
       + (CASE WHEN training_hours > 100 THEN 1 ELSE 0 END) AS INTEGER) AS outlier_score,
    CASE WHEN accuracy < 0 THEN 'logging_bug'
         WHEN accuracy >= 0.999 AND loss < 0.01 THEN 'data_leakage'
         WHEN cost_usd > 1500 THEN 'runaway_cost'
         WHEN training_hours > 100 THEN 'long_training'
         WHEN dataset_size < 100 THEN 'tiny_dataset' END AS likely_cause
  FROM cur, b)
"""

OUTLIER_SCORE_SQL = _SCORED_SQL + "SELECT run_id, outlier_score FROM scored"

LIKELY_CAUSE_SQL = _SCORED_SQL + "SELECT run_id, likely_cause FROM scored"

COMBINED_OUTLIERS_SQL = _SCORED_SQL + """
SELECT run_id, model_name, cost_usd, accuracy, loss, training_hours, dataset_size, outlier_score, likely_cause
FROM scored WHERE outlier_score >= 2 ORDER BY outlier_score DESC, run_id
"""

COMBINED_TOP30_SQL = COMBINED_OUTLIERS_SQL + " LIMIT 30"
