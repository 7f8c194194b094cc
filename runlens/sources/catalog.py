"""Session-catalog helpers: databases, external tables over existing files, discovery, teardown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the database if it does not exist yet."""
    loc = f" LOCATION {quote_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)}{loc}")


def register_table(spark: SparkSession, db: str, table: str, path: str, schema: T.StructType,
                   fmt: str = "csv", options: dict | None = None, partitions: list[str] = ()) -> None:
    """Register files at ``path`` as an external table if the name is free; files are not touched."""
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    opts = {"header": "true", **(options or {}), "path": path}
    opt_sql = ", ".join(f"{quote_ident(k)} {quote_text(v)}" for k, v in opts.items())
    parts = f" PARTITIONED BY ({', '.join(map(quote_ident, partitions))})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_ident(db)}.{quote_ident(table)} ({cols}) "
              f"USING {fmt} OPTIONS ({opt_sql}){parts}")


def replace_table(spark: SparkSession, db: str, table: str, path: str, schema: T.StructType,
                  fmt: str = "csv", options: dict | None = None) -> None:
    """Let an external table show the files at ``path`` from now on, registering it if it is new.

    The files it showed before stay in place, so queries that are still reading them finish.
    """
    if table_exists(spark, db, table):
        spark.sql(f"ALTER TABLE {quote_ident(db)}.{quote_ident(table)} SET LOCATION {quote_text(path)}")
        spark.catalog.refreshTable(f"{quote_ident(db)}.{quote_ident(table)}")
    else:
        register_table(spark, db, table, path, schema, fmt, options)


def replace_partitions(spark: SparkSession, db: str, table: str, written: DataFrame, partitions: list[str],
                       at_once: int = 1000) -> None:
    """Let an external Parquet table show the partitions of ``written``, files just stored, in place of its own.

    Partitions that ``written`` does not hold keep their files. Only the list of partitions passes
    through the driver, as it does in any change of a catalog.
    """
    # The path is an escaped address, in which a plus sign stands for itself.
    folder = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    found = written.select(*partitions, folder.alias("folder")).distinct().collect()
    name = f"{quote_ident(db)}.{quote_ident(table)}"

    def spec(row) -> str:
        values = [f"{quote_ident(p)} = {'null' if row[p] is None else quote_text(row[p])}" for p in partitions]
        return f"PARTITION ({', '.join(values)})"

    for i in range(0, len(found), at_once):
        block = found[i : i + at_once]
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(spec, block))}")
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(f'{spec(r)} LOCATION {quote_text(r.folder)}' for r in block)}")
    spark.catalog.refreshTable(name)


def list_tables(spark: SparkSession, db: str) -> DataFrame:
    """Table names of a database, one row each."""
    return spark.sql(f"SHOW TABLES IN {quote_ident(db)}").select("tableName")


def find_table(spark: SparkSession, db: str, keywords: list[str], exclude: list[str] = ()) -> str | None:
    """First table name, ascending, whose lower-cased name holds any keyword; None if none does."""
    names = list_tables(spark, db).where(~F.col("tableName").isin(list(exclude)))
    cond = None
    for k in keywords:
        c = F.lower("tableName").contains(k.lower())
        cond = c if cond is None else cond | c
    first = names.where(cond).orderBy("tableName").limit(1).collect()
    return first[0]["tableName"] if first else None


def table_exists(spark: SparkSession, db: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{quote_ident(db)}.{quote_ident(table)}")


def drop_table(spark: SparkSession, db: str, table: str) -> bool:
    """Drop the table if present; return whether it existed. External files stay in place."""
    existed = table_exists(spark, db, table)
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(db)}.{quote_ident(table)}")
    return existed
