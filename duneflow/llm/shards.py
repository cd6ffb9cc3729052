"""Shards for training by jump consistent hashing.

The hash walks through the shard counts at which a key would move if shards
were added one by one, and stops at the last one within the present count. No
ring or table is kept, a key's shard depends on the key and the count alone,
and one more shard takes about one row in n from the others, into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most moves of one key. It moves about ln(shards) times; more than this many
#: has a probability below 1e-50 for any number of shards.
MOVES = 128
#: Rows that one task numbers, on average.
BLOCK_ROWS = 50_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of each key. A null key is a key like others."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def move(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(2.0**53)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / draw).alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOVES)))
    return F.aggregate(steps, start, move, lambda state: state["at"].cast("int"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Deal the documents of ``docs`` out to shards by their ``doc_id``.

    Adds ``size`` (UTF-8 bytes of ``text``, none if it is null, plus 16),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard: 0, 1,
    2 and so on without gaps. Columns that already have these names are
    replaced, all others stay. Rows with one id, or with none, share a shard.

    Slots are numbered in blocks of each shard, whose sizes are counted first,
    so that no task holds a whole shard. Blocks go by id and text, as one id, or
    none, may stand on many rows.
    """
    placed = (docs.drop("size", "text_crc32", "shard", "slot").select(F.struct("*").alias("row"))
              .withColumn("shard", jump_shard(F.col("row.doc_id"), shards)))
    blocks = max(1, -(-docs.count() // (shards * BLOCK_ROWS)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "row.doc_id", "row.text"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    text = F.coalesce("row.text", F.lit(""))
    sized = placed.withColumn("size", F.octet_length(text).cast("long") + 16).withColumn("text_crc32", F.crc32(text.cast("binary")))
    within = Window.partitionBy("shard", "block").orderBy("row.doc_id", "text_crc32", "size")
    return (sized.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "block"])
            .select("row.*", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))
