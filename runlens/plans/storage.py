"""Jobs that write, register, read back and report on stored tables.

Every job writes below ``run_folder(spark, job)`` (inside the session's shared work folder), so two
runs never collide and no stored file is ever replaced. Tables that a rerun replaces are external
ones with a fixed name: the catalog is pointed at the new files once they are complete.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.columns import finite_or_null, model_key, parse_start_time
from runlens.operators.versions import latest_per_key
from runlens.plans import drift, outliers
from runlens.plans.summaries import current_runs
from runlens.session import materialize, run_folder, work_root
from runlens.sources import catalog
from runlens.sources.files import CSV_TEXT_OPTIONS, read_csv, read_json_lines, save_result, write_csv, write_json_lines
from runlens.sources.tables import RUN_COLUMNS, RUN_SCHEMA, run_metrics, run_upload_lines, training_runs
from runlens.sources.uploads import parse_upload_lines, upload_file_report_of

DATABASE = "mlops_demo_db"
RUNS_TABLE = "ml_training_runs"

log = logging.getLogger(__name__)


def database_location(spark: SparkSession, db: str = DATABASE) -> str:
    return f"{work_root(spark)}/runlens/warehouse/{db}.db"


def csv_round_trip(spark: SparkSession, root: str, db: str = DATABASE, table: str = "exported_runs") -> DataFrame:
    """Write current runs (13 columns) as CSV with headers and read them back with the declared schema.

    The table ``exported_runs`` shows the files of the latest run alone.
    """
    folder = f"{run_folder(spark, 'csv_round_trip')}/runs_csv"
    write_csv(current_runs(spark, root).select(*RUN_COLUMNS), folder)
    catalog.ensure_database(spark, db, database_location(spark, db))
    catalog.replace_table(spark, db, table, folder, RUN_SCHEMA, options=CSV_TEXT_OPTIONS)
    return read_csv(spark, folder, RUN_SCHEMA)


METRIC_EVENT_SCHEMA = T.StructType([
    T.StructField("metric_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.LongType()), T.StructField("step", T.LongType()),
    T.StructField("metric_name", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("extra", T.StringType()),
])


def json_metrics_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write metric events as JSON lines (non-finite values as NULL) and read them back typed."""
    folder = f"{run_folder(spark, 'json_metrics_scan')}/metrics_json"
    events = run_metrics(spark, root).withColumn("value", finite_or_null("value"))
    write_json_lines(events, folder)
    return read_json_lines(spark, folder, METRIC_EVENT_SCHEMA)


def inferred_fields_of(table: DataFrame) -> DataFrame:
    """The fields of a table read without a schema: field, data_type and filled_rows, its rows with a value.

    Whole numbers are ``bigint``, other numbers ``double`` and all else ``string``; fields without a value are left out.
    """
    numbers = {"bigint": "bigint", "double": "double"}
    filled = F.array(*[F.struct(F.lit(f.name).alias("field"), F.lit(numbers.get(f.dataType.simpleString(), "string")).alias("data_type"),
                                F.col(f"filled.`{f.name}`").alias("filled_rows")) for f in table.schema.fields])
    counts = table.agg(F.struct(*[F.count(F.col(f"`{name}`")).alias(name) for name in table.columns]).alias("filled"))
    return counts.select(F.inline(filled)).where("filled_rows > 0")


def json_inferred_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write metric events as JSON lines, read them back without a schema and report each field's type.

    The types follow from all lines, not from a sample, so neither their order nor their split into files matters.
    """
    folder = f"{run_folder(spark, 'json_inferred_scan')}/metrics_json"
    write_json_lines(run_metrics(spark, root).withColumn("value", finite_or_null("value")), folder)
    return inferred_fields_of(read_json_lines(spark, folder))


def register_runs_table(spark: SparkSession, root: str, db: str = DATABASE, table: str = RUNS_TABLE) -> DataFrame:
    """Write runs as CSV, create the database and register an external table; verify the count.

    The database and the table are created only if absent; a later run points the table at its own
    files. The count reads through the table, so it reports the rows just written.
    """
    folder = f"{run_folder(spark, 'register_runs_table')}/{table}"
    write_csv(training_runs(spark, root).select(*RUN_COLUMNS), folder)
    catalog.ensure_database(spark, db, database_location(spark, db))
    catalog.replace_table(spark, db, table, folder, RUN_SCHEMA, options={"escape": '"'})
    count = spark.table(f"{db}.{table}").count()
    return spark.createDataFrame([(db, table, count)], "database string, table_name string, row_count bigint")


def teardown_table(spark: SparkSession, db: str = DATABASE, table: str = RUNS_TABLE) -> DataFrame:
    """Drop a registered table if present, keeping the database and the table's data files."""
    files_before: list[str] = []
    location = None
    if catalog.table_exists(spark, db, table):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.{table}").where(
            F.col("col_name") == "Location").first()["data_type"]
        files_before = sorted(spark.table(f"{db}.{table}").inputFiles())
    existed = catalog.drop_table(spark, db, table)
    kept = True
    if location is not None:
        kept = sorted(spark.read.option("header", True).csv(location).inputFiles()) == files_before
    return spark.createDataFrame([(table, existed, kept)], "table_name string, existed boolean, files_kept boolean")


def discover_preview(spark: SparkSession, db: str, preview: int = 5) -> DataFrame:
    """Pick a CSV-like and a JSON-like table of ``db`` by name keywords and preview a few rows each."""
    picks = [("csv", catalog.find_table(spark, db, ["csv", "sales"])),
             ("json", catalog.find_table(spark, db, ["json", "model"], exclude=[RUNS_TABLE]))]
    rows = [(role, name, len(spark.table(f"{db}.{name}").limit(preview).collect()))
            for role, name in picks if name is not None]
    return spark.createDataFrame(rows, "role string, table_name string, preview_rows int")


def start_month_text(ts: str = "timestamp"):
    return F.coalesce(F.date_format(parse_start_time(ts), "yyyy-MM"), F.lit("unknown"))


def write_runs_partitioned(spark: SparkSession, root: str, db: str = DATABASE, table: str = "runs_by_month") -> DataFrame:
    """Write current runs as Parquet partitioned by start month and model; report rows per partition.

    The table ``runs_by_month`` then shows them: a rerun replaces the partitions it writes and leaves
    the others alone. The rebalance
    hint clusters rows by the partition columns, so each task writes few files per partition, and
    lets adaptive execution split a huge partition (one model in one month) over several tasks and
    merge tiny ones.
    """
    runs = current_runs(spark, root).withColumns({
        "start_month": start_month_text(),
        "model_key": F.coalesce(model_key("model_name"), F.lit("unknown")),
    })
    folder = f"{run_folder(spark, 'write_runs_partitioned')}/runs"
    partitions = ["start_month", "model_key"]
    runs.hint("rebalance", *partitions).write.partitionBy(*partitions).parquet(folder)
    written = spark.read.schema(runs.schema).parquet(folder)  # else Spark guesses types from the partition names
    catalog.ensure_database(spark, db, database_location(spark, db))
    catalog.register_table(spark, db, table, folder, runs.schema, fmt="parquet", partitions=partitions)
    catalog.replace_partitions(spark, db, table, written, partitions)
    return written.groupBy("start_month", F.col("model_key").alias("model_name")).agg(F.count(F.lit(1)).alias("rows"))


ANALYSES = [
    ("profile", lambda runs, st: outliers.profile_of(runs, [0.5], ["median"])),
    ("zscore", lambda runs, st: outliers.zscore_outliers_of(runs, stats=st())),
    ("iqr", lambda runs, st: outliers.iqr_outliers_of(runs, stats=st())),
    ("percentile", lambda runs, st: outliers.percentile_outliers_of(runs, stats=st())),
    ("combined", lambda runs, st: outliers.combined_outliers_of(runs, stats=st())),
    ("drift", lambda runs, st: drift.drift_alerts_of(runs)),
]


def outlier_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run the six outlier analyses, store each result in its own folder and report row counts.

    The current runs are computed once and stored; all six analyses read that table, and the four
    detectors share one statistics pass. A failing analysis is reported with status 'failed', its
    error is logged, and the others go on; failing statistics fail only the analyses that use them.
    """
    out = run_folder(spark, "outlier_report_batch")
    runs = materialize(outliers.current(spark, root), spark, "outlier_report_batch", "current_runs")
    st = functools.cache(lambda: outliers.shared_stats(runs))
    rows = []
    for name, job in ANALYSES:
        try:
            path = save_result(job(runs, st), out, name)
            rows.append((name, spark.read.parquet(path).count(), "succeeded"))
        except Exception:  # reported as a failed analysis; the batch goes on
            log.exception("analysis %s failed", name)
            rows.append((name, None, "failed"))
    return spark.createDataFrame(rows, "analysis string, row_count bigint, status string")


def upload_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded CSV file: header, blank, parsed and quarantined line counts and CRLF use."""
    return upload_file_report_of(run_upload_lines(spark, root))


def merge_uploads_of(current: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed uploads into current runs by run_id; the latest (file_name, line_no) upload wins.

    Both sides are stacked with a priority and one ``row_number() = 1`` pass keeps, per run_id, the
    winning upload or else the tracker row: one shuffle, pre-limited map-side, no join.
    """
    uploads = parsed.where(F.col("run_id").isNotNull()).select(
        *RUN_COLUMNS, F.lit("upload").alias("source"), F.lit(1).alias("_prio"), "file_name", "line_no")
    tracker = current.select(*RUN_COLUMNS, F.lit("tracker").alias("source"), F.lit(0).alias("_prio"),
                             F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))
    both = uploads.unionByName(tracker)
    order = [F.col("_prio").desc(), F.col("file_name").desc_nulls_last(), F.col("line_no").desc_nulls_last()]
    return latest_per_key(both, "run_id", order).select(*RUN_COLUMNS, "source")


def merge_run_uploads(spark: SparkSession, root: str, db: str = DATABASE, table: str = "merged_runs") -> DataFrame:
    """Replace the table ``merged_runs`` by current runs with uploaded corrections; a rerun gives the same rows."""
    parsed, _ = parse_upload_lines(run_upload_lines(spark, root))
    merged = merge_uploads_of(current_runs(spark, root), parsed)
    folder = f"{run_folder(spark, 'merge_run_uploads')}/runs"
    merged.write.parquet(folder)
    catalog.ensure_database(spark, db, database_location(spark, db))
    catalog.replace_table(spark, db, table, folder, merged.schema, fmt="parquet")
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- DuckDB statements of the same results (for the tests)

_HEADER_SQL = "'" + ",".join(RUN_COLUMNS) + "'"

UPLOAD_FILE_REPORT_SQL = f"""
WITH c AS (SELECT file_name, line, regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '') AS t FROM run_upload_lines),
k AS (SELECT file_name, line, CASE WHEN t = {_HEADER_SQL} THEN 'header' WHEN t = '' THEN 'blank'
        WHEN len(string_split(regexp_replace(t, '"[^"]*"', '', 'g'), ',')) = 13 THEN 'data' ELSE 'malformed' END AS kind FROM c)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) FILTER (WHERE kind = 'malformed') AS quarantined_lines, bool_and(suffix(line, '\r')) AS crlf
FROM k GROUP BY file_name
"""

JSON_METRICS_SCAN_SQL = """
SELECT metric_id, run_id, CAST(epoch AS BIGINT) AS epoch, step, metric_name,
       CASE WHEN isfinite(value) THEN value END AS value, logged_at, received_at, extra
FROM run_metrics
"""

JSON_INFERRED_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS field, '{kind}' AS data_type, count({value}) AS filled_rows FROM run_metrics HAVING count({value}) > 0"
    for name, kind, value in [
        ("metric_id", "bigint", "metric_id"), ("run_id", "string", "run_id"), ("epoch", "bigint", "epoch"), ("step", "bigint", "step"),
        ("metric_name", "string", "metric_name"), ("value", "double", "CASE WHEN isfinite(value) THEN value END"),
        ("logged_at", "string", "logged_at"), ("received_at", "string", "received_at"), ("extra", "string", "extra")])

CSV_ROUND_TRIP_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS rk
             FROM training_runs) WHERE rk = 1)
SELECT run_id, timestamp, model_name, framework, dataset_size, training_hours, gpu_memory_gb, accuracy, loss,
       num_epochs, learning_rate, batch_size, cost_usd FROM cur
"""

REGISTER_RUNS_TABLE_SQL = f"""
SELECT '{DATABASE}' AS database, '{RUNS_TABLE}' AS table_name, count(*) AS row_count FROM training_runs
"""

WRITE_RUNS_PARTITIONED_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingested_at DESC) AS rk
             FROM training_runs) WHERE rk = 1)
SELECT coalesce(strftime(coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'),
         try_strptime(timestamp, '%d/%m/%Y %H:%M')), '%Y-%m'), 'unknown') AS start_month,
       coalesce(lower(trim(model_name)), 'unknown') AS model_name, count(*) AS rows
FROM cur GROUP BY 1, 2
"""

OUTLIER_REPORT_BATCH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS analysis, CAST(count(*) AS BIGINT) AS row_count, 'succeeded' AS status FROM ({sql})"
    for name, sql in [("profile", outliers.PROFILE_MEDIAN_SQL), ("zscore", outliers.ZSCORE_OUTLIERS_SQL),
                      ("iqr", outliers.IQR_OUTLIERS_SQL), ("percentile", outliers.PERCENTILE_OUTLIERS_SQL),
                      ("combined", outliers.COMBINED_OUTLIERS_SQL), ("drift", drift.DRIFT_ALERTS_SQL)])
