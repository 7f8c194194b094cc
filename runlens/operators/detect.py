"""Statistical outlier detectors: z-score, Tukey fences and percentile cut-offs.

Statistics always cover the whole input (outliers included). They are computed once per group by
``metric_summary`` and attached to every row. Without groups the statistics are one row of a few
numbers per metric (a proven size): that row is fetched once and inlined as literals, which is what
a scalar subquery does physically, but Spark would re-run a subquery for every field referenced.
The second pass over the rows is then a map-only filter with no join and no shuffle. With groups
they are attached by an equi-join on the group key, which the planner broadcasts only after
measuring the statistics table at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.quantiles import join_on_keys, metric_summary, wide_stats


def with_stats(df: DataFrame, metrics: dict[str, Column], group_cols: list[str] | tuple = (),
               probs: list[float] | tuple = (), exact: bool = True,
               stats: dict[str, Column] | None = None) -> DataFrame:
    """Attach ``<metric>__<stat>`` columns (cnt, mean, stddev, min_val, max_val, q_<p>) to every row.

    ``stats`` takes global statistics computed earlier (``global_stats``), so several detectors over
    the same rows share one statistics pass instead of each scanning the rows again.
    """
    if stats is not None and not group_cols:
        return df.select("*", *[c.alias(k) for k, c in stats.items()])
    group_cols = list(group_cols)
    summary = metric_summary(df, metrics, group_cols, probs, exact)
    wide = wide_stats(summary, list(metrics), group_cols)
    stat_cols = [c for c in wide.columns if c not in group_cols]
    if not group_cols:
        return df.select("*", *stat_literals(wide))
    return join_on_keys(df, wide, group_cols, how="left")


def global_stats(df: DataFrame, metrics: dict[str, Column], probs: list[float] | tuple = (),
                 exact: bool = True) -> dict[str, Column]:
    """Global ``<metric>__<stat>`` statistics as literals, for reuse by several detectors."""
    return stat_literal_map(wide_stats(metric_summary(df, metrics, (), probs, exact), list(metrics)))


def stat_literals(one_row: DataFrame) -> list[Column]:
    """The single row of a statistics table as typed literal columns."""
    return [c.alias(name) for name, c in stat_literal_map(one_row).items()]


def stat_literal_map(one_row: DataFrame) -> dict[str, Column]:
    """The single row of a statistics table as {column name: typed literal}."""
    row = one_row.first()
    return {f.name: F.lit(row[f.name] if row is not None else None).cast(f.dataType)
            for f in one_row.schema.fields}


def zscore(x: Column, mean: Column, stddev: Column) -> Column:
    """|x - mean| / stddev; NULL when x is NULL or the stddev is NULL or 0."""
    return F.when(stddev != 0, F.abs(x - mean) / stddev)


def add_zscores(df: DataFrame, metrics: dict[str, Column], out_names: dict[str, str],
                group_cols: list[str] | tuple = (), stats: dict[str, Column] | None = None) -> DataFrame:
    """Add an unrounded z-score column per metric, named by ``out_names[metric]``."""
    scored = with_stats(df, metrics, group_cols, stats=stats)
    for m, expr in metrics.items():
        scored = scored.withColumn(out_names[m], zscore(expr, F.col(f"{m}__mean"), F.col(f"{m}__stddev")))
    return scored


def fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    """Tukey fences q1 - k*IQR and q3 + k*IQR."""
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
