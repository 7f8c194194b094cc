"""Data-quality checks of reported runs against formats and the model registry.

The registry is small (one row per registered model) but it is never assumed to be: joins with it
are plain equi-joins, which adaptive execution turns into broadcasts once it has measured the side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.shipping import ship_by_value
from runlens.functions.columns import model_key, month_start, names_where, nan_to_null, parse_start_time, trimmed
from runlens.plans.outliers import current
from runlens.plans.summaries import current_runs
from runlens.session import run_folder
from runlens.sources.tables import RUN_COLUMNS, model_registry, training_runs

ship_by_value(__name__)

RULES = ["accuracy_out_of_range", "bad_timestamp", "missing_value", "negative_value", "unknown_model"]


def rule_conditions(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Runs with one boolean column per validation rule (true = the run fails it)."""
    names = registry.select(F.col("model_name").alias("_reg_name")).distinct()
    joined = runs.join(names, model_key("model_name") == F.col("_reg_name"), "left")
    doubles = {"training_hours", "accuracy", "loss", "learning_rate", "cost_usd"}
    missing = [F.col(c).isNull() | (F.isnan(F.col(c)) if c in doubles else F.lit(False)) for c in RUN_COLUMNS]
    # Comparisons use NaN-free values: Spark orders NaN above every number, so NaN > 1 holds.
    neg = [nan_to_null(c) < 0 for c in ["dataset_size", "training_hours", "loss", "cost_usd"]]
    acc = nan_to_null("accuracy")

    def fails(conds: list[Column]) -> Column:
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return F.coalesce(out, F.lit(False))

    return joined.withColumns({
        "missing_value": fails(missing),
        "bad_timestamp": F.col("timestamp").isNotNull() & parse_start_time("timestamp").isNull(),
        "unknown_model": F.col("_reg_name").isNull(),
        "accuracy_out_of_range": F.coalesce((acc < 0) | (acc > 1), F.lit(False)),
        "negative_value": fails(neg),
    }).drop("_reg_name")


def validate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Number of current runs failing each of five data checks (always five rows)."""
    checked = rule_conditions(current_runs(spark, root), model_registry(spark, root))
    counts = checked.agg(*[F.count(F.when(F.col(r), 1)).alias(r) for r in RULES])
    arr = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in RULES])
    return counts.select(F.inline(arr))


def quarantine_of(runs: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into (valid runs, quarantined runs with sorted reasons)."""
    checked = rule_conditions(runs, registry).withColumn(
        "reasons", names_where([(r, F.col(r)) for r in RULES]))
    valid = checked.where(F.size("reasons") == 0).select(*runs.columns)
    bad = checked.where(F.size("reasons") > 0).select(*runs.columns, "reasons")
    return valid, bad


def quarantine_invalid_runs(spark: SparkSession, root: str) -> DataFrame:
    """Write valid runs to a clean table and failing runs, with reasons, to a quarantine table."""
    valid, bad = quarantine_of(current_runs(spark, root), model_registry(spark, root))
    out = run_folder(spark, "quarantine_invalid_runs")
    valid.write.parquet(f"{out}/clean")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("run_id", "reasons")


# Dash and hyphen characters that become '-': Unicode class Pd, plus those that Unicode files under
# other classes: soft hyphen, hyphen bullet, swung dash, minus sign, superscript and subscript minus.
DASHES = r"[\p{Pd}\x{00AD}\x{2043}\x{2053}\x{2212}\x{207B}\x{208B}]"


@F.pandas_udf(T.StringType())
def nfkc(names: pd.Series) -> pd.Series:
    """Unicode compatibility normalization (NFKC); Spark SQL has no built-in for it."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def normalized_name(c: Column) -> Column:
    """NFKC text with every dash turned into '-', outer white space removed, lower case."""
    dashed = F.regexp_replace(nfkc(c), DASHES, "-")
    return F.lower(trimmed(dashed))


def normalize_model_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw model-name spelling with its canonical name, registry match and row count.

    Raw names are collapsed first (partial aggregation), so the Python normalizer runs once per
    distinct spelling, never per row.
    """
    spellings = training_runs(spark, root).groupBy(F.col("model_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("row_count"))
    named = spellings.withColumn("normalized_name", normalized_name(F.col("raw_name")))
    reg = model_registry(spark, root).select(F.col("model_name").alias("_reg")).distinct()
    joined = named.join(reg, F.col("normalized_name") == F.col("_reg"), "left")
    return joined.select("raw_name", "normalized_name", F.col("_reg").isNotNull().alias("registered"), "row_count")


def unregistered_models(spark: SparkSession, root: str) -> DataFrame:
    """Model keys used by current runs that no registry entry has, with first and last arrival."""
    runs = current(spark, root).select(model_key("model_name").alias("model_name"), "ingested_at")
    per_key = (runs.where(F.col("model_name").isNotNull()).groupBy("model_name")
               .agg(F.count(F.lit(1)).alias("runs"), F.min("ingested_at").alias("first_ingested"),
                    F.max("ingested_at").alias("last_ingested")))
    reg = model_registry(spark, root).select("model_name")
    return per_key.join(reg, "model_name", "left_anti")


def runs_after_retirement(spark: SparkSession, root: str) -> DataFrame:
    """Runs of registered models that started after the model was retired."""
    runs = current(spark, root).select("run_id", model_key("model_name").alias("model_name"),
                                       parse_start_time("timestamp").alias("started_at"))
    retired = model_registry(spark, root).where(F.col("retired_at").isNotNull()).select("model_name", "retired_at")
    return (runs.join(retired, "model_name").where(F.col("started_at") > F.col("retired_at"))
            .select("run_id", "model_name", "started_at", "retired_at"))


def cost_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost and hours per owning team; runs of unknown models count as 'unassigned'."""
    runs = current(spark, root).select(model_key("model_name").alias("_key"),
                                       month_start(parse_start_time("timestamp")).alias("month"),
                                       "cost_usd", "training_hours").where(F.col("month").isNotNull())
    teams = model_registry(spark, root).select(F.col("model_name").alias("_key"), "owner_team")
    joined = runs.join(teams, "_key", "left").withColumn("team", F.coalesce("owner_team", F.lit("unassigned")))
    return joined.groupBy("team", "month").agg(F.count(F.lit(1)).alias("runs"), F.sum("cost_usd").alias("total_cost"),
                                               F.sum("training_hours").alias("total_hours"))


# ---------------------------------------------------------------- DuckDB statements of the same results (for the tests)

_CUR_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank
    FROM training_runs) WHERE version_rank = 1),
reg AS (SELECT DISTINCT model_name AS reg_name FROM model_registry),
chk AS (
  SELECT cur.*,
    coalesce(run_id IS NULL OR timestamp IS NULL OR model_name IS NULL OR framework IS NULL OR dataset_size IS NULL
      OR training_hours IS NULL OR isnan(training_hours) OR gpu_memory_gb IS NULL OR accuracy IS NULL OR isnan(accuracy)
      OR loss IS NULL OR isnan(loss) OR num_epochs IS NULL OR learning_rate IS NULL OR isnan(learning_rate)
      OR batch_size IS NULL OR cost_usd IS NULL OR isnan(cost_usd), false) AS missing_value,
    timestamp IS NOT NULL AND coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'),
      try_strptime(timestamp, '%d/%m/%Y %H:%M')) IS NULL AS bad_timestamp,
    reg_name IS NULL AS unknown_model,
    coalesce(NOT isnan(accuracy) AND (accuracy < 0 OR accuracy > 1), false) AS accuracy_out_of_range,
    coalesce(dataset_size < 0 OR (NOT isnan(training_hours) AND training_hours < 0) OR (NOT isnan(loss) AND loss < 0)
      OR (NOT isnan(cost_usd) AND cost_usd < 0), false) AS negative_value
  FROM cur LEFT JOIN reg ON lower(trim(cur.model_name)) = reg.reg_name)
"""

VALIDATE_RUNS_SQL = _CUR_SQL + """
SELECT 'accuracy_out_of_range' AS rule, count(*) FILTER (WHERE accuracy_out_of_range) AS violations FROM chk
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE bad_timestamp) FROM chk
UNION ALL SELECT 'missing_value', count(*) FILTER (WHERE missing_value) FROM chk
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE negative_value) FROM chk
UNION ALL SELECT 'unknown_model', count(*) FILTER (WHERE unknown_model) FROM chk
"""

QUARANTINE_INVALID_RUNS_SQL = _CUR_SQL + """,
r AS (SELECT run_id, list_filter([CASE WHEN accuracy_out_of_range THEN 'accuracy_out_of_range' END,
        CASE WHEN bad_timestamp THEN 'bad_timestamp' END, CASE WHEN missing_value THEN 'missing_value' END,
        CASE WHEN negative_value THEN 'negative_value' END, CASE WHEN unknown_model THEN 'unknown_model' END],
        lambda x: x IS NOT NULL) AS reasons FROM chk)
SELECT run_id, reasons FROM r WHERE len(reasons) > 0
"""

UNREGISTERED_MODELS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank
    FROM training_runs) WHERE version_rank = 1)
SELECT lower(trim(model_name)) AS model_name, count(*) AS runs, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested
FROM cur WHERE model_name IS NOT NULL AND lower(trim(model_name)) NOT IN (SELECT model_name FROM model_registry)
GROUP BY 1
"""

RUNS_AFTER_RETIREMENT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank
    FROM training_runs) WHERE version_rank = 1),
s AS (SELECT run_id, lower(trim(model_name)) AS model_name,
        coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'),
                 try_strptime(timestamp, '%d/%m/%Y %H:%M')) AS started_at FROM cur)
SELECT s.run_id, s.model_name, s.started_at, r.retired_at
FROM s JOIN model_registry r ON s.model_name = r.model_name
WHERE r.retired_at IS NOT NULL AND s.started_at > r.retired_at
"""

COST_BY_TEAM_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS version_rank
    FROM training_runs) WHERE version_rank = 1),
s AS (SELECT lower(trim(model_name)) AS k,
        CAST(date_trunc('month', coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
          try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(timestamp, '%d/%m/%Y %H:%M'))) AS DATE) AS month,
        CASE WHEN isnan(cost_usd) THEN NULL ELSE cost_usd END AS cost,
        CASE WHEN isnan(training_hours) THEN NULL ELSE training_hours END AS hours FROM cur)
SELECT coalesce(r.owner_team, 'unassigned') AS team, month, count(*) AS runs, sum(cost) AS total_cost, sum(hours) AS total_hours
FROM s LEFT JOIN model_registry r ON s.k = r.model_name WHERE month IS NOT NULL GROUP BY 1, 2
"""
