"""The corpus pipeline: from raw documents to sharded training data.

Each stage takes ``(spark, docs, tables_dir)``, with ``docs`` as the stage
before left them, and returns a DataFrame. All but the last return the columns
of ``documents``. Ids may be missing or repeated: what depends on a text alone
is carried back to the rows by a hash of the text. ``run`` writes each stage's outcome to the shared folder, so
that none is repeated if executors are lost later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.llm import decontamination, mixture, near_duplicates, shards, toxicity
from duneflow.llm.picking import Ids
from duneflow.llm.queries import SHARDS, TARGETS, TOXIC
from duneflow.llm.storage import stored
from duneflow.sources.tables import read_table


def by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of its text as each row's ``doc_id``."""
    return docs.withColumn("doc_id", F.xxhash64("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels", ("doc_id", "toxic")))
    toxic = Ids(toxicity.score_toxicity(by_text(docs), model).where(F.col("score") >= TOXIC).select("doc_id"), "toxic")
    return toxic.leave_out(docs, F.xxhash64("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group of near copies. Rows without an id come last."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")
    found = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("not kept")
    copies = stored(found.select("component_id", F.col("doc_id").alias("row")), "near-copies")
    members = copies.unionByName(copies.select("component_id", F.col("component_id").alias("row")).distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = (members.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
             .select("first.row"))
    dropped = Ids(members.join(first, "row", "left_anti").select(F.col("row").alias("doc_id")), "dropped-rows")
    return dropped.leave_out(rows, F.col("row")).select("doc.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a copy of a benchmark item."""
    items = read_table(spark, tables_dir, "benchmark", ("item_id", "text"))
    found = Ids(decontamination.find_contamination(by_text(docs), items).select("doc_id"), "contaminated")
    return found.leave_out(docs, F.xxhash64("text"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that languages get their target shares of the tokens. Every document stays."""
    extra = Ids(mixture.mix(by_text(docs), "lang", TARGETS).where("copies > 1").select("doc_id", "copies"), "copies")
    near, far = extra.near(docs, F.xxhash64("text"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    return far.unionByName(near.join(extra.table, "doc_id", "left").select("row", repeats).select("row.*"))


def deal_out(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its shard and its slot there."""
    return shards.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixture", mix_to_targets),
    ("shards", deal_out),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
