"""Input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duneflow.session import configure

# Columns of the shop's input tables, in table order.
SHOP_CUSTOMERS = ("customer_id", "name", "email", "country")
SHOP_ORDERS = ("order_id", "customer_id", "product", "amount", "order_date")
LANDED_LINES = ("file_name", "line_no", "line")
QUEUE_MESSAGES = ("message_id", "queue_name", "body", "sent_at")
DOC_PUTS = ("doc_id", "index_name", "version", "put_at", "source")
COLUMN_MAPPINGS = ("table_name", "position", "source_name", "source_type",
                   "target_name", "target_type")
SEARCH_REQUESTS = ("request_id", "index_name", "query_text", "size")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one input table; selecting ``columns`` keeps the scan pruned."""
    configure(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def stream_files(spark: SparkSession, folder: str, schema: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the Parquet files under ``folder``.

    ``file_glob`` names what to read there, such as one table of a folder of
    tables. Like a table that is read at once, it may be a file or a folder of
    files; a stream takes both only from a path that is a pattern, which the
    braces make of any name. ``max_files_per_trigger`` bounds a micro-batch.
    """
    configure(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def shop_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_customers", SHOP_CUSTOMERS)


def shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders", SHOP_ORDERS)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines", LANDED_LINES)


def queue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_messages", QUEUE_MESSAGES)


def doc_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_puts", DOC_PUTS)


def column_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_mappings", COLUMN_MAPPINGS)


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests", SEARCH_REQUESTS)
