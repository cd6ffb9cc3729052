"""A document store on Parquet: puts are appended, reads resolve versions.

Layout under the store folder:

* ``puts/``   - batch puts, partitioned by ``index_name``;
* ``stream/`` - documents written by streaming jobs (a streaming file sink
  keeps its own log, and batch rows appended beside it would be invisible to
  readers, so the two writers never share a folder).

An index is created on first use simply by its first put. Readers see, per
(index, id), the put with the highest version, ties to the latest put time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.operators.documents import current_documents
from duneflow.session import configure

PUT_SCHEMA = "doc_id string, version bigint, put_at timestamp, source string, index_name string"


def put_documents(puts: DataFrame, store: str) -> None:
    """Append puts ``(index_name, doc_id, version, put_at, source)``."""
    (puts.select("doc_id", "version", "put_at", "source", "index_name")
     .write.mode("append").partitionBy("index_name").parquet(f"{store}/puts"))


def read_puts(spark: SparkSession, store: str) -> DataFrame:
    configure(spark)
    return (spark.read.schema(PUT_SCHEMA).option("basePath", f"{store}/puts")
            .parquet(f"{store}/puts")
            .select("index_name", "doc_id", "version", "put_at", "source"))


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """Current documents of the store (see :func:`current_documents`)."""
    return current_documents(read_puts(spark, store))


def current_sources(spark: SparkSession, store: str) -> DataFrame:
    """(index_name, doc_id, version, put_at, source) with source as VARIANT."""
    return read_current(spark, store).select("index_name", "doc_id", "version", "put_at",
                                             F.col("doc").alias("source"))
