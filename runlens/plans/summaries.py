"""Per-model and per-period summaries of training runs, and raw-table health reports.

Grouped statistics use partial (map-side) aggregation, so a model holding a third of all runs
costs one partial row per map task before the shuffle, never one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.columns import (finite_or_null, any_true, hours_between, model_key, month_start, nan_to_null,
                                       parse_start_time, round_half_away, yes_no)
from runlens.operators.detect import fences, with_stats, zscore
from runlens.operators.quantiles import join_on_keys, metric_summary, qcol
from runlens.operators.versions import current_runs as latest_versions
from runlens.plans.outliers import (FENCE_METRICS, FENCE_NAMES, PROFILE_METRICS, ZSCORE_NAMES,
                                    Z_THRESHOLD, current, current_once, metric_exprs)
from runlens.sources.tables import training_runs


def keyed(runs: DataFrame) -> DataFrame:
    """Runs with ``model_name`` replaced by its grouping key (trimmed, lower case)."""
    return runs.withColumn("model_name", model_key("model_name"))


def current_runs(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every run, all 18 columns as stored (NaN kept)."""
    return latest_versions(training_runs(spark, root))


def profile_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model key and metric: count, mean, stddev, min, max and exact quartiles, unrounded."""
    summary = metric_summary(keyed(current_once(spark, root)), metric_exprs(PROFILE_METRICS),
                             group_cols=["model_name"], probs=[0.25, 0.5, 0.75])
    return summary.select("model_name", "metric", "cnt", "mean", "stddev", "min_val", "max_val",
                          F.col(qcol(0.25)).alias("p25"), F.col(qcol(0.5)).alias("p50"),
                          F.col(qcol(0.75)).alias("p75"))


def zscore_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose z-score within their own model exceeds 3 on any of four metrics."""
    runs = keyed(current_once(spark, root))
    metrics = metric_exprs(PROFILE_METRICS)
    s = with_stats(runs, metrics, group_cols=["model_name"])
    zs = {ZSCORE_NAMES[m]: zscore(e, F.col(f"{m}__mean"), F.col(f"{m}__stddev")) for m, e in metrics.items()}
    return (s.where(any_true([z > Z_THRESHOLD for z in zs.values()]))
            .select("run_id", "model_name", *[round_half_away(z, 2).alias(n) for n, z in zs.items()]))


def cost_zscore_by_framework(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose cost has a z-score above 3 within their own framework; NULL is a framework too."""
    runs = current_once(spark, root, "run_id", "framework", "cost_usd").select("run_id", "framework", finite_or_null("cost_usd").alias("cost_usd"))
    s = with_stats(runs, {"cost_usd": F.col("cost_usd")}, group_cols=["framework"])
    z = zscore(F.col("cost_usd"), F.col("cost_usd__mean"), F.col("cost_usd__stddev"))
    return s.where(z > Z_THRESHOLD).select("run_id", "framework", "cost_usd", round_half_away(z, 2).alias("cost_zscore"))


COST_ZSCORE_BY_FRAMEWORK_SQL = """
WITH cur AS (SELECT run_id, framework, CASE WHEN isfinite(cost_usd) THEN cost_usd END AS cost_usd
             FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank FROM training_runs)
             WHERE version_rank = 1),
s AS (SELECT framework, avg(cost_usd) AS m, stddev_samp(cost_usd) AS sd FROM cur GROUP BY framework)
SELECT run_id, cur.framework, cost_usd, round(abs(cost_usd - m) / sd, 2) AS cost_zscore
FROM cur JOIN s ON cur.framework IS NOT DISTINCT FROM s.framework WHERE sd > 0 AND abs(cost_usd - m) / sd > 3
"""


def iqr_outliers_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Runs outside their own model's Tukey fences on cost, training hours or dataset size."""
    runs = keyed(current_once(spark, root))
    metrics = metric_exprs(FENCE_METRICS)
    s = with_stats(runs, metrics, group_cols=["model_name"], probs=[0.25, 0.75])
    flags = {}
    for m, e in metrics.items():
        lo, hi = fences(F.col(f"{m}__{qcol(0.25)}"), F.col(f"{m}__{qcol(0.75)}"))
        flags[FENCE_NAMES[m]] = (e < lo) | (e > hi)
    return (s.where(any_true(list(flags.values())))
            .select("run_id", "model_name", *[yes_no(c).alias(n) for n, c in flags.items()]))


def model_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model key and start month: runs, failures, mean accuracy, total hours and cost."""
    runs = keyed(current(spark, root)).withColumn("start_month", month_start(parse_start_time("timestamp")))
    return (runs.where(F.col("start_month").isNotNull())
            .groupBy("model_name", "start_month")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("failed_runs"),
                 F.avg("accuracy").alias("mean_accuracy"),
                 F.sum("training_hours").alias("total_hours"),
                 F.sum("cost_usd").alias("total_cost")))


def cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Run counts and cost by framework and GPU memory, with both subtotals and a grand total."""
    runs = current(spark, root)
    return (runs.cube("framework", "gpu_memory_gb")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("cost_usd").alias("total_cost"),
                 F.grouping("framework").alias("_gf"), F.grouping("gpu_memory_gb").alias("_gg"))
            .select("framework", "gpu_memory_gb", (F.col("_gf") == 0).alias("by_framework"),
                    (F.col("_gg") == 0).alias("by_gpu"), "runs", "total_cost"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per start month: runs, runs arriving more than a day after they ended, worst lateness."""
    runs = current(spark, root).select(
        parse_start_time("timestamp").alias("start"), nan_to_null("training_hours").alias("hours"),
        "ingested_at")
    finite = runs.where(F.col("start").isNotNull() & F.col("hours").isNotNull()
                        & (F.abs(F.col("hours")) != F.lit(float("inf"))))
    late = finite.withColumn("lateness", hours_between(F.col("ingested_at"), F.col("start")) - F.col("hours"))
    return (late.groupBy(month_start("start").alias("start_month"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("lateness") > 24, 1)).alias("late_runs"),
                 F.max("lateness").alias("max_lateness_hours")))


def duplicate_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs reported more than once: rows, distinct versions, exact repeats and statuses seen."""
    runs = training_runs(spark, root)
    # Versions are counted over (run_id, ingested_at) pairs collapsed first, so the distinct
    # count needs no per-run set of timestamps.
    per_version = runs.groupBy("run_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"), F.collect_set("status").alias("st"))
    return (per_version.groupBy("run_id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("st")))).alias("statuses"))
            .where(F.col("rows") > 1)
            .select("run_id", "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_repeats"),
                    "statuses"))


def null_nan_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and NaN counts for each of the 18 columns of the raw runs table, in one scan."""
    runs = training_runs(spark, root)
    doubles = {f.name for f in runs.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in runs.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"))
        nan = F.count(F.when(F.isnan(F.col(c)), 1)) if c in doubles else F.lit(0).cast("long")
        aggs.append(nan.alias(f"{c}__nans"))
    one = runs.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                                 F.col(f"{c}__nans").alias("nans")) for c in runs.columns])
    return one.select(F.col("_rows").alias("rows"), F.inline(per_col)).select(
        "column_name", "rows", "nulls", "nans")


def parse_run_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Text start time of each current run parsed into a timestamp (NULL when unparseable)."""
    return current_runs(spark, root).select(
        "run_id", F.col("timestamp").alias("raw_timestamp"), parse_start_time("timestamp").alias("started_at"))


def model_leaderboard(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The three most accurate valid runs per model (a top-k per group)."""
    runs = keyed(current_runs(spark, root))
    acc = F.col("accuracy")
    valid = runs.where(F.col("model_name").isNotNull() & (F.col("status") == "completed") & ~F.isnan(acc)
                       & (acc >= 0) & (acc < 0.999))
    w = Window.partitionBy("model_name").orderBy(acc.desc(), F.col("loss").asc_nulls_last(), F.col("run_id"))
    # row_number() <= k is pre-limited per map task (partial WindowGroupLimit) before the shuffle.
    return (valid.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("model_name", F.col("rank").cast("int"), "run_id", "accuracy", "loss"))


def hparam_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean accuracy of completed runs, run count and failure share per optimizer and learning rate."""
    runs = current(spark, root)
    return (runs.groupBy(F.col("hparams.optimizer").alias("optimizer"), "learning_rate")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg(F.when(F.col("status") == "completed", F.col("accuracy"))).alias("mean_accuracy"),
                 (F.count(F.when(F.col("status") == "failed", 1)) / F.count(F.lit(1))).alias("failed_share")))


def tag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: current runs carrying it (repeats in one list count once) and their total cost."""
    runs = current(spark, root)
    tagged = runs.select(F.explode(F.array_distinct("tags")).alias("tag"), "cost_usd").where(F.col("tag").isNotNull())
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("runs"), F.sum("cost_usd").alias("total_cost"))


def cost_residual_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose cost is more than three residual stddevs off a per-GPU-size line in hours."""
    fit_set = current(spark, root).where(
        F.col("cost_usd").isNotNull() & F.col("training_hours").isNotNull() & F.col("gpu_memory_gb").isNotNull())
    coef = (fit_set.groupBy("gpu_memory_gb")
            .agg(F.count(F.lit(1)).alias("_n"), F.avg("training_hours").alias("_mx"), F.avg("cost_usd").alias("_my"),
                 F.covar_samp("training_hours", "cost_usd").alias("_cxy"), F.var_samp("training_hours").alias("_vx"))
            .where((F.col("_n") >= 3) & (F.col("_vx") > 0))
            .select("gpu_memory_gb", (F.col("_cxy") / F.col("_vx")).alias("_b"), "_mx", "_my"))
    fitted = (join_on_keys(fit_set, coef, ["gpu_memory_gb"])
              .withColumn("fitted_cost", F.col("_my") + F.col("_b") * (F.col("training_hours") - F.col("_mx")))
              .withColumn("residual", F.col("cost_usd") - F.col("fitted_cost")))
    spread = fitted.groupBy("gpu_memory_gb").agg(F.stddev_samp("residual").alias("_s"))
    return (join_on_keys(fitted, spread, ["gpu_memory_gb"])
            .where(F.abs(F.col("residual")) > 3 * F.col("_s"))
            .select("run_id", "gpu_memory_gb", "fitted_cost", "residual"))


def approx_distinct_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per ingestion day: exact rows and HyperLogLog++ estimates of distinct runs and models."""
    runs = training_runs(spark, root)
    daily = (runs.groupBy(F.to_date("ingested_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.approx_count_distinct("run_id", rsd).alias("_runs"),
                  F.approx_count_distinct(model_key("model_name"), rsd).alias("_models")))
    return daily.select("day", "rows", F.least("_runs", "rows").alias("distinct_runs"),
                        F.least("_models", "rows").alias("distinct_models"))


def heavy_hitter_models(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The models with the most current runs and their counts.

    Counts come from a partially aggregated ``groupBy``: each map task ships one partial count
    per key, so the counts are exact at the cost of a sketch and well inside the error bound.
    """
    runs = current_runs(spark, root)
    counts = runs.groupBy(model_key("model_name").alias("model_name")).agg(F.count(F.lit(1)).alias("est_runs"))
    return counts.orderBy(F.col("est_runs").desc(), F.col("model_name").asc_nulls_last()).limit(top)


# ---------------------------------------------------------------- DuckDB statements of the same results (for the tests)

_RAW_CURRENT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank
    FROM training_runs) WHERE version_rank = 1)
"""

_START_SQL = ("coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'), "
              "try_strptime(timestamp, '%d/%m/%Y %H:%M'))")

CURRENT_RUNS_SQL = _RAW_CURRENT_SQL + "SELECT * FROM cur"

PROFILE_BY_MODEL_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank
    FROM training_runs) WHERE version_rank = 1),
long AS (
  SELECT lower(trim(model_name)) AS model_name, 'cost_usd' AS metric, CASE WHEN isnan(cost_usd) THEN NULL ELSE cost_usd END AS v FROM latest
  UNION ALL SELECT lower(trim(model_name)), 'accuracy', CASE WHEN isnan(accuracy) THEN NULL ELSE accuracy END FROM latest
  UNION ALL SELECT lower(trim(model_name)), 'training_hours', CASE WHEN isnan(training_hours) THEN NULL ELSE training_hours END FROM latest
  UNION ALL SELECT lower(trim(model_name)), 'dataset_size', CAST(dataset_size AS DOUBLE) FROM latest),
agg AS (SELECT model_name, metric, count(v) AS cnt, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_val,
               max(v) AS max_val, list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS xs
        FROM long GROUP BY model_name, metric)
SELECT model_name, metric, cnt, mean, stddev, min_val, max_val, xs[CAST(ceil(0.25 * cnt) AS BIGINT)] AS p25,
       xs[CAST(ceil(0.5 * cnt) AS BIGINT)] AS p50, xs[CAST(ceil(0.75 * cnt) AS BIGINT)] AS p75
FROM agg
"""

MODEL_MONTHLY_SUMMARY_SQL = _RAW_CURRENT_SQL + f"""
SELECT lower(trim(model_name)) AS model_name, CAST(date_trunc('month', {_START_SQL}) AS DATE) AS start_month,
       count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       avg(CASE WHEN isnan(accuracy) THEN NULL ELSE accuracy END) AS mean_accuracy,
       sum(CASE WHEN isnan(training_hours) THEN NULL ELSE training_hours END) AS total_hours,
       sum(CASE WHEN isnan(cost_usd) THEN NULL ELSE cost_usd END) AS total_cost
FROM cur WHERE {_START_SQL} IS NOT NULL GROUP BY 1, 2
"""

COST_ROLLUP_SQL = _RAW_CURRENT_SQL + """
SELECT framework, gpu_memory_gb, grouping(framework) = 0 AS by_framework, grouping(gpu_memory_gb) = 0 AS by_gpu,
       count(*) AS runs, sum(CASE WHEN isnan(cost_usd) THEN NULL ELSE cost_usd END) AS total_cost
FROM cur GROUP BY CUBE (framework, gpu_memory_gb)
"""

LATE_ARRIVAL_REPORT_SQL = _RAW_CURRENT_SQL + f""",
t AS (SELECT {_START_SQL} AS st, training_hours AS h, ingested_at FROM cur),
l AS (SELECT st, (epoch_us(ingested_at) - epoch_us(st)) / 3.6e9 - h AS lateness FROM t
      WHERE st IS NOT NULL AND h IS NOT NULL AND isfinite(h))
SELECT CAST(date_trunc('month', st) AS DATE) AS start_month, count(*) AS runs,
       count(*) FILTER (WHERE lateness > 24) AS late_runs, max(lateness) AS max_lateness_hours
FROM l GROUP BY 1
"""

DUPLICATE_RUN_REPORT_SQL = """
SELECT run_id, count(*) AS rows, count(DISTINCT ingested_at) AS versions,
       count(*) - count(DISTINCT ingested_at) AS exact_repeats, list_sort(list(DISTINCT status)) AS statuses
FROM training_runs GROUP BY run_id HAVING count(*) > 1
"""

PARSE_RUN_TIMESTAMPS_SQL = _RAW_CURRENT_SQL + f"SELECT run_id, timestamp AS raw_timestamp, {_START_SQL} AS started_at FROM cur"

MODEL_LEADERBOARD_SQL = _RAW_CURRENT_SQL + """,
v AS (SELECT lower(trim(model_name)) AS model_name, run_id, accuracy, loss FROM cur
      WHERE model_name IS NOT NULL AND status = 'completed' AND NOT isnan(accuracy) AND accuracy >= 0 AND accuracy < 0.999),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, loss ASC NULLS LAST, run_id) AS rank FROM v)
SELECT model_name, CAST(rank AS INTEGER) AS rank, run_id, accuracy, loss FROM r WHERE rank <= 3
"""

HPARAM_SUMMARY_SQL = _RAW_CURRENT_SQL + """
SELECT hparams.optimizer AS optimizer, learning_rate, count(*) AS runs,
       avg(CASE WHEN status = 'completed' AND NOT isnan(accuracy) THEN accuracy END) AS mean_accuracy,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS failed_share
FROM cur GROUP BY 1, 2
"""

TAG_SUMMARY_SQL = _RAW_CURRENT_SQL + """,
t AS (SELECT unnest(list_distinct(tags)) AS tag, CASE WHEN isnan(cost_usd) THEN NULL ELSE cost_usd END AS cost FROM cur)
SELECT tag, count(*) AS runs, sum(cost) AS total_cost FROM t WHERE tag IS NOT NULL GROUP BY tag
"""

COST_RESIDUAL_OUTLIERS_SQL = _RAW_CURRENT_SQL + """,
f AS (SELECT run_id, gpu_memory_gb, training_hours AS x, cost_usd AS y FROM cur
      WHERE cost_usd IS NOT NULL AND NOT isnan(cost_usd) AND training_hours IS NOT NULL AND NOT isnan(training_hours)
        AND gpu_memory_gb IS NOT NULL),
c AS (SELECT gpu_memory_gb, covar_samp(x, y) / var_samp(x) AS b, avg(x) AS mx, avg(y) AS my FROM f
      GROUP BY gpu_memory_gb HAVING count(*) >= 3 AND var_samp(x) > 0),
r AS (SELECT f.run_id, f.gpu_memory_gb, my + b * (x - mx) AS fitted_cost, y - (my + b * (x - mx)) AS residual
      FROM f JOIN c USING (gpu_memory_gb)),
s AS (SELECT gpu_memory_gb, stddev_samp(residual) AS s FROM r GROUP BY gpu_memory_gb)
SELECT run_id, gpu_memory_gb, fitted_cost, residual FROM r JOIN s USING (gpu_memory_gb) WHERE abs(residual) > 3 * s
"""
