"""Exact duplicates: one document stays of all whose texts are equal without white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import materialize
from runlens.sources.tables import read_table

# Copies of one text are compared in so many shares at once, whatever their number.
SHARES = 16


def content_key(text: Column) -> Column:
    """The 128-bit hash that groups equal texts."""
    return F.unhex(F.md5(text))


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def group_copies(docs: DataFrame, key: Callable[[Column], Column] = content_key) -> DataFrame:
    """For each document: keep_id, group_size, kept and text_sha256.

    Documents are grouped by a 128-bit hash of their text without white space. Of each group the
    one with the most characters stays, then the smallest doc_id. The bytes inside each group are
    compared through their smallest and largest text, which are equal only if all are: partial
    minima keep a group of any size spread over the tasks. Groups of different texts (a hash
    collision) are grouped anew by the text itself.

    NULL text counts as empty, so all blank documents are copies of each other. Rows that repeat a
    doc_id count one by one, and all rows with the doc_id that stays are marked kept. A NULL
    doc_id comes after all others; such a row is kept only if its group holds no other id. Columns
    other than doc_id and text are not used.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id"), F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                       without_spaces(F.col("text")).alias("bare")).withColumn("key", key(F.col("bare").cast("binary")))
    hashed = materialize(rows.select("doc_id", "chars", "key", F.sha2("bare", 256).alias("text_sha256")),
                         spark, "exact_duplicates", "hashed")
    groups = materialize(_stays(hashed, "key"), spark, "exact_duplicates", "groups")

    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int").alias("share")
    repeated = groups.filter("group_size > 1").select("key", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    ends = (rows.select("key", share, "bare").join(repeated, ["key", "share"])
            .groupBy("key", "share").agg(F.min("bare").alias("low"), F.max("bare").alias("high"))
            .groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    collided = materialize(ends.filter("low <> high").select("key"), spark, "exact_duplicates", "collided")

    result = hashed.join(groups, "key")
    if not collided.isEmpty():
        apart = rows.join(collided, "key", "left_semi").withColumn("text_sha256", F.sha2("bare", 256))
        result = (result.join(collided, "key", "left_anti").drop("key")
                  .unionByName(apart.join(_stays(apart, "bare"), "bare").drop("bare", "key")))
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _stays(rows: DataFrame, by: str) -> DataFrame:
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))
    return rows.groupBy(by).agg(first["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns, one row each."""
    kept = group_copies(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    hashed = docs.withColumn("_of", F.sha2(without_spaces(F.col("text")), 256))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_of") == F.col("_sha"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_of"]).select(docs.columns)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return group_copies(read_table(spark, root, "documents"))
