"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning (partition coalescing,
# skew-join splitting, broadcast of sides measured small), UTC wall clock, ANSI SQL.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "runlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The cluster-shared folder jobs write below.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder); when neither is set, the
    session's warehouse folder, where Spark itself keeps managed tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_runlens_work"
    return root.rstrip("/")


def materialize(df, spark: SparkSession, job: str, name: str):
    """Write ``df`` once under the job's run folder and read it back.

    Several analyses over the same derived table then scan a plain columnar table instead of each
    recomputing it (for current runs: a full shuffle of the raw reports), and the lineage is cut
    there, so a lost executor never forces a rerun from the raw input.
    """
    path = f"{run_folder(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root, so runs never collide."""
    return f"{work_root(spark)}/runlens/{job}/{uuid.uuid4().hex}"
