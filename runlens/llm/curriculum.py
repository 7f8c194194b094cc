"""Mixing sources to target weights: a time-varying curriculum that gives each document its place in training."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.text import WORD
from runlens.session import materialize
from runlens.sources.tables import read_table

# Weights and schedules go to the sources in code point order and repeat. A schedule is the weight
# over training time, as straight lines between (time, weight) points: even, falling, rising.
WEIGHTS = (5.0, 2.0, 1.0)
SCHEDULES = (((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))
SHARE = 1.5
REPEATS = 2
# Each source's order is cut into 2**SLICE_BITS slices, whose sums are added up apart.
SLICE_BITS = 12


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source, for ``totals`` of one row (source, source_size) per source.

    All targets together are ``share`` times all words, split by weight; a source gives at most
    ``repeats`` times its words, and what it cannot give goes to the others by weight. That is a
    common level of words per weight: sources are capped in the order of their cap per weight for
    as long as the level reaches their cap. Adds target and place (the source's number in order).
    """
    everything = Window.partitionBy(F.lit(0))
    upto = everything.orderBy("_ratio", "place").rowsBetween(Window.unboundedPreceding, 0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (totals.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("_w", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
              .withColumn("_cap", F.col("source_size").cast("double") * repeats)
              .withColumn("_ratio", F.col("_cap") / F.col("_w"))
              .withColumn("_all", F.sum("source_size").over(everything) * share))
    at_cap = F.sum("_cap").over(upto) + F.col("_ratio") * (F.sum("_w").over(everything) - F.sum("_w").over(upto))
    capped = ranked.withColumn("_capped", at_cap <= F.col("_all"))
    left = F.col("_all") - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(everything)
    weight = F.sum(F.when(F.col("_capped"), 0.0).otherwise(F.col("_w"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.least("_cap", F.col("_w") * F.try_divide(left, weight)))
    return capped.withColumn("target", target).select("source", "source_size", "place", "target")


def when_reached(schedule: tuple[tuple[float, float], ...], part: Column) -> Column:
    """The time at which a source following ``schedule`` has given the share ``part`` of its words."""
    areas = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:])]
    demand, done, out = part * sum(areas), 0.0, None
    for (t0, w0), (t1, w1), area in zip(schedule, schedule[1:], areas):
        slope, rest = (w1 - w0) / (t1 - t0), F.greatest(demand - done, F.lit(0.0))
        into = (F.sqrt(F.greatest(w0 * w0 + 2 * slope * rest, F.lit(0.0))) - w0) / slope if slope else rest / w0
        time = F.least(F.lit(t0) + into, F.lit(t1))
        done += area
        out = F.when(demand <= done, time) if out is None else out.when(demand <= done, time)
    return out.otherwise(F.lit(schedule[-1][0]))


def place_documents(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, schedules=SCHEDULES, share: float = SHARE,
                    repeats: int = REPEATS, seed: int = 17) -> DataFrame:
    """Add source_size, target, taken and positions to rows with doc_id, source and size.

    In a seeded order, the documents of a source lie end to end on a line of words, which repeats
    ``repeats`` times. A copy is taken if its middle lies before the source's target, so a source
    misses its target by half a document at most. The share of the target that lies before a copy
    gives its position: the time at which the source's schedule has asked for so many words.
    Sizes are summed within slices of the order, so a source with most of the documents spreads
    over as many tasks as there are slices.

    Documents without words have size 0 and go where they lie. NULL is a source of its own, the
    last one. Rows that repeat a doc_id are documents of their own. Reruns agree.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = sized.withColumn("_draw", draw).withColumn("_slice", F.shiftright("_draw", 64 - SLICE_BITS))
    slices = materialize(rows.groupBy("source", "_slice").agg(F.sum("size").alias("_words")), sized.sparkSession,
                         "curriculum", "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, repeats)
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0)))
               .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
               .select(F.col("source").alias("_s"), F.col("_slice").alias("_of"), "_offset", "source_size", "target", "place"))
    inside = Window.partitionBy("source", "_slice").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_of"))))
    starts = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)),
                         lambda k: (F.col("_offset") + F.col("_inside") + k * F.col("source_size")).cast("double"))
    taken = F.filter(starts, lambda start: start + F.col("size") / 2 < F.col("target"))
    turn = F.col("place") % len(schedules)

    def position(start: Column) -> Column:
        part = F.coalesce(F.try_divide(start, F.col("target")), F.lit(0.0))
        out = when_reached(schedules[0], part)
        for i, schedule in enumerate(schedules[1:], 1):
            out = F.when(turn == i, when_reached(schedule, part)).otherwise(out)
        return out

    return (placed.withColumn("positions", F.transform(taken, position))
            .withColumn("taken", F.col("size") * F.size("positions"))
            .drop("_draw", "_slice", "_inside", "_offset", "_s", "_of", "place"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents in training order: as often as the mix takes them, with their own columns."""
    whole = docs.select("doc_id", "source", n_words().alias("size"), F.struct("*").alias("row"))
    return (place_documents(whole).select("row", F.explode("positions").alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select("row.*"))


def in_file_order(docs: DataFrame) -> DataFrame:
    """The rows of a table of Parquet files in the order in which they were written.

    ``mix_sources`` gives documents in training order, and their table keeps it from file to file. Spark reads
    files in any order, so this sorts rows by file and place again. Rows that come from no files stay as they are.
    """
    try:
        docs.select("_metadata")
    except AnalysisException:
        return docs
    name = F.col("_metadata.file_name")
    order = {"_length": F.length(name), "_file": name, "_row": F.col("_metadata.row_index")}
    return docs.withColumns(order).repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that the mix takes of it, by training position."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", n_words().alias("size"))
    placed = place_documents(materialize(docs, spark, "curriculum", "sizes"))
    return placed.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy("positions", "doc_id")
