"""Tables stored by the hash of a key, which joins and groups on that key read without a shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from runlens.session import run_folder


def bucketed(df: DataFrame, key: str, job: str) -> DataFrame:
    """Store ``df`` in the shared work folder, in as many buckets of ``key`` as a shuffle has partitions."""
    spark, name = df.sparkSession, f"{job}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).sortWithinPartitions(key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", f"{run_folder(spark, job)}/{name}").saveAsTable(name))
    return spark.table(name)
