"""Iteratively trimmed statistics: drop values beyond 3 standard deviations until none remain.

Each round is a global aggregate over the stored values (partial aggregation, one small result row
per metric); the values themselves never leave the executors. The kept set after a round is the
previous kept set minus values whose z-score under that round's statistics is above 3, so it is a
growing conjunction of per-round conditions over the stored values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.plans.outliers import PROFILE_METRICS, current
from runlens.session import run_folder

MAX_ROUNDS = 100


def _trim_loop(metrics: list[str], round_stats, max_rounds: int) -> list[tuple]:
    """The trimming rounds; ``round_stats(live, conds)`` gives {metric: (n, mean, sd)} of kept values."""
    state = {m: {"conds": [], "done": False, "n0": None, "n": None, "mean": None, "sd": None} for m in metrics}
    for _ in range(max_rounds + 1):
        live = [m for m in metrics if not state[m]["done"]]
        if not live:
            break
        got = round_stats(live, {m: state[m]["conds"] for m in live})
        for m in live:
            st = state[m]
            n, mean, sd = got[m]
            if st["n0"] is None:
                st["n0"] = n
            elif n == st["n"]:
                st["conds"].pop()
                st["done"] = True
                continue
            st["n"], st["mean"], st["sd"] = n, mean, sd
            if sd is None or sd == 0:
                st["done"] = True
            else:
                st["conds"].append((mean, sd))
    open_metrics = [m for m in metrics if not state[m]["done"]]
    if open_metrics:
        raise RuntimeError(f"values of {open_metrics} are still being removed after {max_rounds} rounds")
    return [(m, len(state[m]["conds"]), state[m]["n0"] - state[m]["n"], state[m]["n"], state[m]["mean"], state[m]["sd"]) for m in metrics]


def _kept(x: Column, conds: list[tuple[float, float]], threshold: float) -> Column:
    cond = x.isNotNull()
    for mean, sd in conds:
        cond = cond & (F.abs(x - F.lit(mean)) / F.lit(sd) <= F.lit(threshold))
    return cond


def trimmed_stats(values: DataFrame, metrics: list[str], threshold: float = 3.0,
                  max_rounds: int = MAX_ROUNDS) -> list[tuple]:
    """Per metric: (metric, rounds, removed, kept, final_mean, final_stddev), over one row per value.

    One aggregate per round serves all live metrics: it gives the statistics of the kept values and,
    by comparing the kept count with the previous round, whether the previous cut removed anything.
    """
    def round_stats(live, conds):
        aggs = []
        for m in live:
            k = _kept(F.col(m), conds[m], threshold)
            aggs += [F.count(F.when(k, 1)).alias(f"{m}__n"), F.avg(F.when(k, F.col(m))).alias(f"{m}__mean"),
                     F.stddev_samp(F.when(k, F.col(m))).alias(f"{m}__sd")]
        row = values.agg(*aggs).first()
        return {m: (row[f"{m}__n"], row[f"{m}__mean"], row[f"{m}__sd"]) for m in live}

    return _trim_loop(metrics, round_stats, max_rounds)


def trimmed_stats_counted(counts: DataFrame, metrics: list[str], threshold: float = 3.0,
                          max_rounds: int = MAX_ROUNDS) -> list[tuple]:
    """As ``trimmed_stats`` over (metric, x, c) rows: each distinct value once with its count.

    Each round takes two small aggregates: the weighted count and mean, then the weighted sum of
    squared deviations from that mean (the two-pass form, which keeps full precision).
    """
    def kept_any(live, conds):
        out = None
        for m in live:
            c = (F.col("metric") == m) & _kept(F.col("x"), conds[m], threshold)
            out = c if out is None else out | c
        return out

    def round_stats(live, conds):
        kept = counts.where(kept_any(live, conds))
        first = {r["metric"]: r for r in kept.groupBy("metric").agg(
            F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("x")) / F.sum("c")).alias("mean")).collect()}
        means = F.element_at(F.create_map(*[v for m in first for v in (F.lit(m), F.lit(first[m]["mean"]))]),
                             F.col("metric")) if first else F.lit(None)
        second = {r["metric"]: r["ss"] for r in kept.groupBy("metric").agg(
            F.sum(F.col("c") * (F.col("x") - means) ** 2).alias("ss")).collect()} if first else {}
        out = {}
        for m in live:
            if m not in first:
                out[m] = (0, None, None)
                continue
            n, mean = first[m]["n"], first[m]["mean"]
            sd = math.sqrt(second[m] / (n - 1)) if n > 1 else None
            out[m] = (n, mean, sd)
        return out

    return _trim_loop(metrics, round_stats, max_rounds)


COLLAPSE_RATIO = 0.1


def iterative_trimmed_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: rounds that removed values, values removed and kept, and the final mean and stddev.

    One pass estimates the distinct (metric, value) pairs. Tracker metrics are rounded, so at scale
    the values collapse to a tiny (metric, value, count) table, which is stored and scanned by every
    round; when the collapse would not shrink the values at least ten times, the metric columns
    are stored and scanned instead. Either way the stored table cuts the lineage.
    """
    folder = run_folder(spark, "iterative_trimmed_zscore")
    cur = current(spark, root).select(*[F.col(m).cast("double").alias(m) for m in PROFILE_METRICS])
    long = cur.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("x"))
                                         for m in PROFILE_METRICS]))).where(F.col("x").isNotNull())
    sizes = long.agg(F.count(F.lit(1)).alias("values"),
                     F.approx_count_distinct(F.struct("metric", "x")).alias("distinct")).first()
    if sizes["values"] and sizes["distinct"] <= COLLAPSE_RATIO * sizes["values"]:
        long.groupBy("metric", "x").agg(F.count(F.lit(1)).alias("c")).write.parquet(f"{folder}/counts")
        rows = trimmed_stats_counted(spark.read.parquet(f"{folder}/counts"), PROFILE_METRICS)
    else:
        cur.write.parquet(f"{folder}/values")
        rows = trimmed_stats(spark.read.parquet(f"{folder}/values"), PROFILE_METRICS)
    return spark.createDataFrame(rows, "metric string, rounds int, removed bigint, kept bigint, "
                                       "final_mean double, final_stddev double")
