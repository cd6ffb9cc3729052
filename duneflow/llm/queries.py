"""The corpus jobs over a folder of tables, each returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.llm import (byte_pairs, decontamination, languages, mixture, near_duplicates, personal_data,
                          quality, resampling, shards, toxicity, web_archives)
from duneflow.sources.tables import read_table

SHARDS = 40
GOOD = 0.3
TOXIC = 0.7
#: Shares of the training tokens by language.
TARGETS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", ("doc_id", "text"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir))


def grade_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. A fifth of the ids is held out from training."""
    docs, held_out = documents(spark, tables_dir), _fold(5) == 0
    labels = read_table(spark, tables_dir, "labels", ("doc_id", "quality")).where(~held_out)
    return quality.score_quality(docs, quality.fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def grade_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences. A third of the ids is held out from training."""
    docs, held_out = documents(spark, tables_dir), _fold(3) == 1
    labels = read_table(spark, tables_dir, "labels", ("doc_id", "toxic")).where(~held_out)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "offending")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, as counts and spans."""
    return personal_data.personal_data_digests(documents(spark, tables_dir))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a slot for every document, and the shard it would have if there were one more."""
    return shards.assign_shards(documents(spark, tables_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shards.jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item."""
    items = read_table(spark, tables_dir, "benchmark", ("item_id", "text"))
    return decontamination.find_contamination(documents(spark, tables_dir), items)


def mix_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to repeat every document so that languages get their target shares of the tokens."""
    docs = read_table(spark, tables_dir, "documents", ("doc_id", "text", "lang"))
    return mixture.mix(docs, "lang", TARGETS)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, with a text model trained on the documents."""
    docs = read_table(spark, tables_dir, "documents", ("text", "lang"))
    return languages.identify_languages(read_table(spark, tables_dir, "pages", ("page_id", "url", "html")), byte_pairs.fit_pairs(docs, "lang"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its archive has it: whether it holds the payload or refers to a page with the same."""
    pages = read_table(spark, tables_dir, "pages", ("page_id", "url", "html"))
    return web_archives.archive_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def resample_to_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how like the benchmark it is, and its rank if it is drawn for that."""
    return resampling.resample(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark", ("text",)))
