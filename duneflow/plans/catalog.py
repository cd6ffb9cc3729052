"""Publishing Parquet folders as external tables in the Spark catalog.

A published table is an external Parquet table: dropping its definition keeps
its files. Publishing again replaces the definition (drop and re-create, as
the session catalog has no ``CREATE OR REPLACE`` for Parquet tables), so a
changed column list is visible at once. A managed table of the same name is
never dropped, because that would delete its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_DATABASE = "sales_db"


def quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def _drop_external(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where("col_name = 'Type'").first()
    if kind is not None and kind["data_type"].strip().upper() == "MANAGED":
        raise ValueError(f"{name} is a managed table; refusing to replace it")
    spark.sql(f"DROP TABLE {quote(name)}")


def publish_table(spark: SparkSession, name: str, path: str, schema: StructType,
                  database: str = DEFAULT_DATABASE) -> DataFrame:
    """Register the Parquet files at ``path`` as ``database.name`` with a
    declared schema, creating the database if absent and replacing an
    earlier definition. Returns the table read by name."""
    ensure_database(spark, database)
    full = f"{database}.{name}"
    _drop_external(spark, full)
    spark.catalog.createTable(full, path=path, source="parquet", schema=schema)
    spark.catalog.refreshTable(full)
    return spark.table(full)


def publish_derived_table(df: DataFrame, name: str, path: str,
                          database: str = DEFAULT_DATABASE,
                          mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and publish it with the schema derived from
    ``df``. With ``mode="overwrite"`` a rerun on the same path replaces both
    data and definition; by default existing data at ``path`` is an error."""
    write_parquet(df, path, mode)
    return publish_table(df.sparkSession, name, path, df.schema, database)


WRITE_MODES = ("errorifexists", "append", "overwrite")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet. ``mode`` is ``errorifexists`` (the default:
    existing data at ``path`` is an error), ``append``, or ``overwrite``,
    which replaces what is at ``path`` and so is only done when asked for.

    Reading a folder while overwriting it would delete the input mid-job, so
    an overwrite onto one of the DataFrame's own input folders is refused.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported mode {mode!r}")
    if mode == "overwrite" and any(_inside(f, path) for f in df.inputFiles()):
        raise ValueError(f"refusing to overwrite {path}, which the DataFrame reads")
    df.write.mode(mode).parquet(path)


def _bare(path: str) -> str:
    return path.split(":", 1)[1] if path.startswith("file:") else path


def _inside(file: str, folder: str) -> bool:
    f, d = _bare(file).replace("///", "/"), _bare(folder).rstrip("/")
    return f == d or f.startswith(d + "/")


def use_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    ensure_database(spark, database)
    spark.catalog.setCurrentDatabase(database)


def sql_query(spark: SparkSession, sql: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run caller-supplied Spark SQL with ``database`` as the default.

    It runs in the caller's session, under its settings. Names are resolved
    when the statement is read, after which the current database is put back.
    """
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)
