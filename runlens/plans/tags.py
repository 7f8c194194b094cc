"""Tag combinations that go along with failed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.versions import current_runs
from runlens.session import materialize
from runlens.sources.tables import training_runs

PER_MILLE = 1


def frequent_tag_sets(runs: DataFrame, per_mille: int = PER_MILLE) -> DataFrame:
    """All tag sets carried by at least ``per_mille`` thousandths of the runs; see ``failure_tag_rules``.

    ``runs`` has status and tags. Runs are first counted per tag list. Sets then grow by one tag at a time: each list
    keeps the frequent sets it has, with the tags that may follow in ascending order, so every set is met once and only
    frequent ones are extended.
    """
    spark = runs.sparkSession
    tags = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("tags", F.array().cast("array<string>")))))
    lists = materialize(runs.groupBy(tags.alias("rest")).agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "failed").alias("failed_runs")),
                        spark, "frequent_tag_sets", "lists")
    total, failed = lists.agg(F.sum("runs"), F.sum("failed_runs")).first()
    sums = [F.sum(c).alias(c) for c in ("runs", "failed_runs")]
    held, found = lists.withColumn("tags", F.array().cast("array<string>")), None
    while True:
        longer = held.select("tags", "rest", "runs", "failed_runs", F.posexplode("rest").alias("i", "tag")).select(
            F.concat("tags", F.array("tag")).alias("tags"), F.expr("slice(rest, i + 2, size(rest))").alias("rest"), "runs", "failed_runs")
        longer = materialize(longer.groupBy("tags", "rest").agg(*sums), spark, "frequent_tag_sets", "held")
        frequent = materialize(longer.groupBy("tags").agg(*sums).where(F.col("runs") * 1000 >= per_mille * (total or 0)),
                               spark, "frequent_tag_sets", "frequent")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            break
        held = longer.where(F.size("rest") > 0).join(frequent.select("tags"), "tags", "left_semi")
    rate = F.col("failed_runs") / F.col("runs")
    return found.select("tags", "runs", "failed_runs", rate.alias("failure_rate"),
                        F.try_divide(rate, F.lit((failed or 0) / total if total else None).cast("double")).alias("lift"))


def failure_tag_rules(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of tags that many runs carry, and how much more often than usual those runs fail.

    Current runs that have ended count, those without tags too. ``lift`` is the failure rate of the runs that carry all
    tags of the set over that of all runs; NULL if no run failed.
    """
    ended = current_runs(training_runs(spark, root).select("run_id", "ingested_at", "status", "tags")).where("status <> 'running'")
    return frequent_tag_sets(ended)


FAILURE_TAG_RULES_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS rk FROM training_runs)
             WHERE rk = 1 AND status <> 'running'),
t AS (SELECT run_id, CAST(status = 'failed' AS INT) AS failed, unnest(list_distinct(tags)) AS tag FROM cur),
sets AS (
  SELECT [tag] AS tags, run_id, failed FROM t WHERE tag IS NOT NULL
  UNION ALL SELECT [a.tag, b.tag], a.run_id, a.failed FROM t a JOIN t b ON a.run_id = b.run_id AND a.tag < b.tag
  UNION ALL SELECT [a.tag, b.tag, c.tag], a.run_id, a.failed FROM t a JOIN t b ON a.run_id = b.run_id AND a.tag < b.tag
            JOIN t c ON a.run_id = c.run_id AND b.tag < c.tag
  UNION ALL SELECT [a.tag, b.tag, c.tag, d.tag], a.run_id, a.failed FROM t a JOIN t b ON a.run_id = b.run_id AND a.tag < b.tag
            JOIN t c ON a.run_id = c.run_id AND b.tag < c.tag JOIN t d ON a.run_id = d.run_id AND c.tag < d.tag)
SELECT tags, count(*) AS runs, CAST(sum(failed) AS BIGINT) AS failed_runs, avg(failed) AS failure_rate,
       avg(failed) / nullif((SELECT avg(CAST(status = 'failed' AS INT)) FROM cur), 0) AS lift
FROM sets GROUP BY tags HAVING count(*) * 1000 >= (SELECT count(*) FROM cur)
"""
