"""A search index on Parquet that grows batch by batch.

Each batch appends its postings: a row for every word of a document, with how
often it is there and how long the document is. Postings lie in one folder for
each of ``BUCKETS`` groups of words, so that a search reads the folders of its
words alone. Every document also has a posting for the empty word, in a folder
of its own; these rows are the list of documents, with their lengths.

Nothing is rewritten. A document added again replaces its earlier version, and
the same version added twice, as after a restart, counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.functions.text import tokens
from duneflow.operators import search

BUCKETS = 64
SCHEMA = "index_name string, doc_id string, version long, dl int, term string, tf long, bucket int"
DOCUMENT = ["index_name", "doc_id", "version"]


def _bucket(term: Column) -> Column:
    return F.when(term == "", -1).otherwise(F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int"))


def add_texts(texts: DataFrame, folder: str) -> None:
    """Append the words of ``texts`` (``index_name``, ``doc_id``, ``version``, ``text``) to the index."""
    words = texts.select(*DOCUMENT, tokens(F.col("text")).alias("tokens"))
    postings = (words.select(*DOCUMENT, F.size("tokens").alias("dl"), F.explode(F.array_append("tokens", F.lit(""))).alias("term"))
                .groupBy(*DOCUMENT, "dl", "term").agg(F.count(F.lit(1)).alias("tf")))
    postings.withColumn("bucket", _bucket(F.col("term"))).hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(folder)


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(folder)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The current version and length ``dl`` of every document of the index."""
    latest = _read(spark, folder).where("bucket = -1").groupBy("index_name", "doc_id").agg(F.max(F.struct("version", "dl")).alias("current"))
    return latest.select("index_name", "doc_id", "current.version", "current.dl")


def terms(spark: SparkSession, folder: str) -> DataFrame:
    """All words of each index."""
    return _read(spark, folder).where("bucket >= 0").select("index_name", "term").distinct()


def postings(spark: SparkSession, folder: str, wanted: DataFrame, current: DataFrame) -> DataFrame:
    """Postings of the ``wanted`` words (``index_name``, ``term``) in ``current`` documents."""
    buckets = [r.bucket for r in wanted.select(_bucket(F.col("term")).alias("bucket")).distinct().collect()]
    found = _read(spark, folder).where(F.col("bucket").isin(buckets)).join(wanted, ["index_name", "term"], "left_semi")
    return (found.groupBy(*DOCUMENT, "term", "dl").agg(F.max("tf").alias("tf")).join(current.select(*DOCUMENT), DOCUMENT, "left_semi"))


def search_stored(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Answer ``requests`` from the index as :func:`duneflow.operators.search.batch_search` does from texts."""
    current, words = documents(spark, folder), search.query_terms(requests)
    found = postings(spark, folder, words.select("index_name", "term").distinct(), current)
    stats = current.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    return search.rank_hits(search.score_postings(words, found, stats), requests)


def search_misspelt(spark: SparkSession, folder: str, words: DataFrame) -> DataFrame:
    """Documents that hold every word of a request, give or take one letter.

    ``words`` has each request's distinct words: ``request_id``, ``index_name``
    and ``term``. Returns ``request_id``, ``doc_id`` and ``misspelt``, how many of
    the words the document holds only with another spelling.
    """
    words = words.withColumnRenamed("term", "word")
    close = search.similar_terms(terms(spark, folder), words.select("index_name", "word").distinct())
    found = postings(spark, folder, close.select("index_name", "term").distinct(), documents(spark, folder))
    held = (found.join(close, ["index_name", "term"]).groupBy("index_name", "doc_id", "word")
            .agg(F.bool_or(F.col("word") == F.col("term")).alias("exact")))
    asked = words.groupBy("request_id").agg(F.count("word").alias("asked"))
    return (words.join(held, ["index_name", "word"]).groupBy("request_id", "doc_id")
            .agg(F.count("word").alias("held"), F.count_if(~F.col("exact")).cast("int").alias("misspelt"))
            .join(asked, "request_id").where("held = asked").select("request_id", "doc_id", "misspelt"))
