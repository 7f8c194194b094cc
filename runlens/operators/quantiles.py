"""Per-metric statistics with exact or approximate quantiles, in one long relation.

Exact quantile (the definition used throughout): quantile p of the n non-NULL values sorted
ascending is the value at 1-based position ceil(p*n).

How the exact value is found without sorting a whole group in one task:

1. One aggregate per (group, metric) computes count, mean, sample stddev, min, max and a
   ``percentile_approx`` sketch at p - 3e and p + 3e (e = 1/accuracy). The sketch's rank error is
   at most e*n, so the two sketch values bracket the exact answer.
2. Each row is tagged, per wanted p, as below the bracket, inside it, or above it (dropped). A
   ``groupBy(group, metric, p, value).count()`` collapses the tagged rows with map-side partial
   aggregation, so hot values and long "below" runs become single counted rows before the shuffle.
3. A window per (group, metric, p), holding only the bracket's distinct values (about 6e*n rows at
   most, fewer with ties), runs the cumulative count; the answer is the first value whose count
   reaches ceil(p*n).

Memory per task is bounded by the bracket, not by the group, so a metric or model holding a third
of all rows is still split across tasks in steps 1 and 2.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10000


def qcol(p: float) -> str:
    """Column name used for quantile p in the long summary, e.g. 0.25 -> 'q_0_25'."""
    return "q_" + f"{p:g}".replace(".", "_").replace("-", "m")


def metric_long(df: DataFrame, metrics: dict[str, Column], group_cols: list[str]) -> DataFrame:
    """Unpivot the metric expressions into rows (group..., _m, _v); NULL values are kept."""
    arr = F.array(*[
        F.struct(F.lit(i).alias("_m"), expr.cast("double").alias("_v"))
        for i, expr in enumerate(metrics.values())
    ])
    return df.select(*group_cols, F.inline(arr))


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                 broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL model name is a group of its own).

    Returns the left columns followed by the right side's non-key columns.
    """
    # Right-side keys are renamed first, so both sides may derive from the same input.
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    r = F.broadcast(renamed) if broadcast_right else renamed
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    extra = [c for c in right.columns if c not in keys]
    return left.join(r, on=cond, how=how).select(*left.columns, *extra)


def _exact_select(long: DataFrame, sketch: DataFrame, keys: list[str], probs: list[float],
                  eps: float, small_sketch: bool) -> DataFrame:
    """Exact rank selection inside the sketch brackets; returns (keys..., q_p...)."""
    # Bracket bounds per p; positions in the sketch array are [lo_0, hi_0, lo_1, hi_1, ...].
    bounds = sketch.select(
        *keys,
        *[(F.lit(float("-inf")) if p - 3 * eps <= 0 else F.col("_b")[2 * j]).alias(f"_lo{j}")
          for j, p in enumerate(probs)],
        *[(F.lit(float("inf")) if p + 3 * eps >= 1 else F.col("_b")[2 * j + 1]).alias(f"_hi{j}")
          for j, p in enumerate(probs)],
        # ceil(p*n) in exact decimal arithmetic: 0.01 * 10000 must give 100, not 101.
        *[F.ceil(F.lit(Decimal(repr(p))) * F.col("_n")).cast("long").alias(f"_k{j}")
          for j, p in enumerate(probs)],
    )
    # One-row-per-metric bounds have a proven size; grouped bounds are left to the planner, which
    # measures them at run time (adaptive execution) before choosing a broadcast.
    joined = join_on_keys(long.where(F.col("_v").isNotNull()), bounds, keys, broadcast_right=small_sketch)
    picked = _bracket_picks(joined, keys, len(probs))
    return picked.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_j") == j, F.col("_q"))).alias(qcol(p)) for j, p in enumerate(probs)
    ])


MAX_LOCAL_GROUPS = 100_000
# Brackets expected to hold more rows than this are narrowed first (see ``_refine_bounds``).
REFINE_ROWS = 20_000_000
REFINE_BUCKETS = 10_000
REFINE_PASSES = 3


def _refine_bounds(long: DataFrame, keys: list[str], bounds: list[dict]) -> list[dict]:
    """Narrow wide brackets in value space before the exact selection.

    Each pass counts, per (group, metric, quantile) bracket, the rows below it and the rows in each
    of ``REFINE_BUCKETS`` equal-width buckets across it (a partially aggregated groupBy, so hot
    values cost one counted row per task). The bucket holding rank k becomes the new bracket. Only
    brackets expected to exceed ``REFINE_ROWS`` rows take part, so small inputs skip this entirely.
    """
    spark = long.sparkSession
    for _ in range(REFINE_PASSES):
        wide = [b for b in bounds if b["expect"] > REFINE_ROWS and b["lo"] is not None and b["hi"] is not None
                and math.isfinite(b["lo"]) and math.isfinite(b["hi"]) and b["hi"] > b["lo"]]
        if not wide:
            return bounds
        key_fields = [long.schema[c] for c in keys]
        table = spark.createDataFrame(
            [tuple(b["key"]) + (b["j"], b["lo"], b["hi"]) for b in wide],
            T.StructType([T.StructField(f.name, f.dataType) for f in key_fields]
                         + [T.StructField("_j", T.IntegerType()), T.StructField("_rlo", T.DoubleType()),
                            T.StructField("_rhi", T.DoubleType())]))
        joined = join_on_keys(long.where(F.col("_v").isNotNull()), table, keys, broadcast_right=True)
        width = (F.col("_rhi") - F.col("_rlo")) / F.lit(float(REFINE_BUCKETS))
        bucket = (F.when(F.col("_v") < F.col("_rlo"), F.lit(-1))
                  .otherwise(F.least(F.floor((F.col("_v") - F.col("_rlo")) / width).cast("int"),
                                     F.lit(REFINE_BUCKETS - 1))))
        counts = (joined.where(F.col("_v") <= F.col("_rhi")).groupBy(*keys, "_j", bucket.alias("_bk"))
                  .agg(F.count(F.lit(1)).alias("_c")).collect())
        hist: dict[tuple, dict[int, int]] = {}
        for r in counts:
            hist.setdefault(tuple(r[k] for k in keys) + (r["_j"],), {})[r["_bk"]] = r["_c"]
        for b in wide:
            h = hist.get(tuple(b["key"]) + (b["j"],), {})
            run = h.get(-1, 0)
            w = (b["hi"] - b["lo"]) / REFINE_BUCKETS
            for i in range(REFINE_BUCKETS):
                c = h.get(i, 0)
                if run + c >= b["k"]:
                    # Keep a margin of one bucket on each side against rounding at bucket edges.
                    b["lo"], b["hi"] = b["lo"] + (i - 1) * w, b["lo"] + (i + 2) * w
                    b["expect"] = c
                    break
                run += c
    return bounds


def _local_summary(long: DataFrame, sketch_rows: list, group_cols: list[str], names: list[str],
                   probs: list[float], exact: bool, accuracy: int) -> DataFrame:
    """Summary when the sketch has at most ``MAX_LOCAL_GROUPS`` rows (checked by the caller).

    The sketch rows (a few numbers per group and metric) are on the driver already. The bracket
    bounds go back as a small local table, broadcast to the bracket pass (its size is the checked
    sketch size), and the picks and the summary are assembled locally: two passes over the rows, no
    shuffle join.
    """
    spark = long.sparkSession
    eps = 1.0 / accuracy
    keys = group_cols + ["_m"]
    key_fields = [long.schema[c] for c in group_cols]
    picks: dict[tuple, float] = {}
    if probs and exact and sketch_rows:
        flat = []
        for r in sketch_rows:
            b = r["_b"] if r["_b"] is not None else [None] * (2 * len(probs))
            for j, p in enumerate(probs):
                flat.append({"key": [r[k] for k in keys], "j": j, "k": int(math.ceil(Decimal(repr(p)) * r["_n"])),
                             "lo": float("-inf") if p - 3 * eps <= 0 else b[2 * j],
                             "hi": float("inf") if p + 3 * eps >= 1 else b[2 * j + 1],
                             "expect": 6 * eps * r["_n"]})
        flat = _refine_bounds(long, keys, flat)
        per_key: dict[tuple, dict[int, dict]] = {}
        for b in flat:
            per_key.setdefault(tuple(b["key"]), {})[b["j"]] = b
        bound_rows = []
        for key, bs in per_key.items():
            js = range(len(probs))
            bound_rows.append(key + tuple(bs[j]["lo"] for j in js) + tuple(bs[j]["hi"] for j in js)
                              + tuple(bs[j]["k"] for j in js))
        schema = T.StructType(
            [T.StructField(f.name, f.dataType) for f in key_fields] + [T.StructField("_m", T.IntegerType())]
            + [T.StructField(f"_lo{j}", T.DoubleType()) for j in range(len(probs))]
            + [T.StructField(f"_hi{j}", T.DoubleType()) for j in range(len(probs))]
            + [T.StructField(f"_k{j}", T.LongType()) for j in range(len(probs))])
        bounds = spark.createDataFrame(bound_rows, schema)
        joined = join_on_keys(long.where(F.col("_v").isNotNull()), bounds, keys, broadcast_right=True)
        found = _bracket_picks(joined, keys, len(probs)).collect()
        picks = {tuple(r[k] for k in keys) + (r["_j"],): r["_q"] for r in found}
    by_key = {tuple(r[k] for k in keys): r for r in sketch_rows}
    if not group_cols:
        wanted = [(m,) for m in range(len(names))]
    else:
        wanted = sorted(by_key, key=lambda k: tuple((v is None, str(v)) for v in k))
    out = []
    for k in wanted:
        r = by_key.get(k)
        m = k[-1]
        base = list(k[:-1]) + [names[m], r["_n"] if r else 0, r["_mean"] if r else None, r["_sd"] if r else None,
                               r["_min"] if r else None, r["_max"] if r else None]
        if exact:
            qs = [picks.get(k + (j,)) for j in range(len(probs))]
        else:
            qs = [(r["_b"][j] if r is not None and r["_b"] is not None else None) for j in range(len(probs))]
        out.append(tuple(base + [None if q is None else float(q) for q in qs]))
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("metric", T.StringType()), T.StructField("cnt", T.LongType()),
           T.StructField("mean", T.DoubleType()), T.StructField("stddev", T.DoubleType()),
           T.StructField("min_val", T.DoubleType()), T.StructField("max_val", T.DoubleType())]
        + [T.StructField(qcol(p), T.DoubleType()) for p in probs])
    return spark.createDataFrame(out, schema)


def _bracket_picks(joined: DataFrame, keys: list[str], n_probs: int) -> DataFrame:
    """(keys..., _j, _q): per probability the first bracket value whose running count reaches k."""
    tags = F.array(*[
        F.struct(
            F.lit(j).alias("_j"),
            F.col(f"_k{j}").alias("_k"),
            F.when(F.col("_v") < F.col(f"_lo{j}"), F.lit(0))
             .when(F.col("_v") <= F.col(f"_hi{j}"), F.lit(1)).otherwise(F.lit(2)).alias("_cls"),
            F.when(F.col("_v") >= F.col(f"_lo{j}"), F.col("_v")).alias("_x"),
        )
        for j in range(n_probs)
    ])
    tagged = joined.select(*keys, F.inline(F.filter(tags, lambda t: t["_cls"] < 2)))
    counted = tagged.groupBy(*keys, "_j", "_k", "_x").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*keys, "_j").orderBy(F.col("_x").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counted.withColumn("_run", F.sum("_c").over(w))
            .where((F.col("_run") >= F.col("_k")) & F.col("_x").isNotNull())
            .groupBy(*keys, "_j").agg(F.min("_x").alias("_q")))


def metric_summary(
    df: DataFrame,
    metrics: dict[str, Column],
    group_cols: list[str] | tuple = (),
    probs: list[float] | tuple = (),
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Statistics per (group, metric): one row per group present and metric.

    Columns: group columns, ``metric`` (name), ``cnt``, ``mean``, ``stddev`` (sample), ``min_val``,
    ``max_val`` and one ``q_<p>`` column per wanted probability. Metric expressions should already
    turn NaN into NULL. Without group columns there is always one row per metric, also for empty
    input. The sketch is computed eagerly; when it has at most ``MAX_LOCAL_GROUPS`` rows the
    summary is finished as a small local table (``_local_summary``), otherwise it stays a lazy,
    fully distributed plan.
    """
    group_cols = list(group_cols)
    probs = list(probs)
    names = list(metrics)
    long = metric_long(df, metrics, group_cols)
    keys = group_cols + ["_m"]
    eps = 1.0 / accuracy
    aggs = [
        F.count("_v").alias("_n"),
        F.avg("_v").alias("_mean"),
        F.stddev_samp("_v").alias("_sd"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ]
    if probs:
        if exact:
            bracket = [b for p in probs for b in (max(p - 3 * eps, 0.0), min(p + 3 * eps, 1.0))]
            aggs.append(F.percentile_approx("_v", bracket, accuracy).alias("_b"))
        else:
            aggs.append(F.percentile_approx("_v", probs, accuracy).alias("_b"))
    sketch = long.groupBy(*keys).agg(*aggs)
    # Size check: when the sketch has at most MAX_LOCAL_GROUPS rows, finish on the driver.
    head = sketch.limit(MAX_LOCAL_GROUPS + 1).collect()
    if len(head) <= MAX_LOCAL_GROUPS:
        return _local_summary(long, head, group_cols, names, probs, exact, accuracy)
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_m") + 1)
    base_cols = [*group_cols, name_of.alias("metric"), F.col("_n").alias("cnt"),
                 F.col("_mean").alias("mean"), F.col("_sd").alias("stddev"),
                 F.col("_min").alias("min_val"), F.col("_max").alias("max_val")]
    if not probs:
        return sketch.select(*base_cols)
    if not exact:
        return sketch.select(*base_cols, *[F.col("_b")[j].alias(qcol(p)) for j, p in enumerate(probs)])
    picked = _exact_select(long, sketch, keys, probs, eps, small_sketch=not group_cols)
    joined = join_on_keys(sketch, picked, keys, how="left", broadcast_right=not group_cols)
    return joined.select(*base_cols, *[F.col(qcol(p)) for p in probs])


def wide_stats(summary: DataFrame, metric_names: list[str], group_cols: list[str] | tuple = ()) -> DataFrame:
    """Pivot a long summary into one row per group with ``<metric>__<stat>`` columns."""
    group_cols = list(group_cols)
    stat_cols = [c for c in summary.columns if c not in group_cols and c != "metric"]
    return summary.groupBy(*group_cols).agg(*[
        F.max(F.when(F.col("metric") == F.lit(m), F.col(c))).alias(f"{m}__{c}")
        for m in metric_names for c in stat_cols
    ])
