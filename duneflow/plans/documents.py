"""Document-store jobs: put versioned JSON documents, list, export, analyse
and search them. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.operators import documents as docs_op
from duneflow.operators import search
from duneflow.session import new_run_folder
from duneflow.sources import document_store as store
from duneflow.sources import search_index
from duneflow.sources.tables import doc_puts, search_requests, shop_customers

MATCH_ALL_SIZE = 10


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents of the puts table."""
    return docs_op.current_documents(doc_puts(spark, tables_dir))


def put_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every row of the puts table into a fresh store; read it back with
    each id resolved to its current version."""
    folder = f"{new_run_folder(spark, 'documents')}/store"
    store.put_documents(doc_puts(spark, tables_dir), folder)
    return store.current_sources(spark, folder)


def match_all(docs: DataFrame, size: int = MATCH_ALL_SIZE) -> DataFrame:
    """Per index, the ``size`` smallest ids with their source, and the true
    number of current documents of the index. Ids are picked first, and only
    then are the sources of these few joined."""
    ids = docs.select("index_name", "doc_id")
    first = search.top_per_group(ids, ["index_name"], [F.col("doc_id").asc()], size).drop("rank")
    totals = ids.groupBy("index_name").agg(F.count("doc_id").alias("total"))
    return (docs.join(first, ["index_name", "doc_id"]).join(totals, "index_name")
            .select("index_name", "doc_id", F.col("doc").alias("source"), "total"))


def search_match_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten documents of each index with the true total."""
    return match_all(current(spark, tables_dir))


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export current documents as JSON lines and read the export back."""
    path = f"{new_run_folder(spark, 'export-documents')}/documents"
    docs_op.export_rows(current(spark, tables_dir)).write.mode("errorifexists").json(path)
    return (spark.read.schema("index_name string, doc_id string, json string").json(path)
            .select("index_name", "doc_id", "json"))


def field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields per index with counts and JSON types."""
    return docs_op.field_inventory(current(spark, tables_dir))


def query_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-stock products grouped by whole rating, with price statistics."""
    return docs_op.query_documents(current(spark, tables_dir))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents per tag and index."""
    return docs_op.tag_counts(current(spark, tables_dir))


def docs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per month of publication."""
    return docs_op.docs_per_month(current(spark, tables_dir))


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product price statistics by stock state."""
    return docs_op.price_stats(current(spark, tables_dir))


def tickets_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets per customer country."""
    return docs_op.tickets_per_country(current(spark, tables_dir), shop_customers(spark, tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct article authors per author country."""
    return docs_op.approx_distinct_authors(current(spark, tables_dir))


def approx_price_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles and 95th percentile by stock state."""
    return docs_op.approx_price_percentiles(current(spark, tables_dir))


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and total frequency of every term per index."""
    return search.term_statistics(search.tokenized(search.document_text(current(spark, tables_dir))))


def batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hits of every saved search request."""
    return search.batch_search(current(spark, tables_dir), search_requests(spark, tables_dir))


def filtered_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ticket searches restricted to open or pending tickets."""
    return search.filtered_search(current(spark, tables_dir), search_requests(spark, tables_dir))


def fuzzy_search(puts: DataFrame, words: DataFrame) -> DataFrame:
    """Index the current documents of ``puts`` and find those that hold all
    ``words`` of a request, misspelt by one letter or not."""
    spark, index = puts.sparkSession, f"{new_run_folder(puts.sparkSession, 'fuzzy-search')}/index"
    search_index.add_texts(search.document_text(docs_op.current_documents(puts)).withColumn("version", F.lit(1).cast("bigint")), index)
    return search_index.search_misspelt(spark, index, words)


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding a saved query's words as a consecutive phrase."""
    return search.phrase_matches(current(spark, tables_dir), search_requests(spark, tables_dir))


def document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each version of every document was the current one."""
    return docs_op.document_history(doc_puts(spark, tables_dir))


def search_text(docs: DataFrame, index_name: str, query_text: str,
                size: int = search.DEFAULT_SIZE) -> DataFrame:
    """Rank one index's documents against ``query_text``:
    (rank, doc_id, score, total_hits)."""
    spark = docs.sparkSession
    request = spark.createDataFrame([(0, index_name, query_text, size)],
                                    "request_id bigint, index_name string, query_text string, size int")
    return search.batch_search(docs.where(F.col("index_name") == index_name), request).select(
        "rank", "doc_id", "score", "total_hits")


def search_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the first saved search request (smallest id) as a free-text query."""
    first = search_requests(spark, tables_dir).orderBy("request_id").first()
    if first is None:
        return spark.createDataFrame([], "rank int, doc_id string, score double, total_hits bigint")
    size = first["size"] if first["size"] is not None else search.DEFAULT_SIZE
    return search_text(current(spark, tables_dir), first["index_name"], first["query_text"], size)


def search_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marked passages of the top hits of every saved search request."""
    docs, requests = current(spark, tables_dir), search_requests(spark, tables_dir)
    return search.highlights(docs, requests, search.batch_search(docs, requests))
