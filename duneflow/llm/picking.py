"""Picking rows of a large table by their ids, while most of the table stays where it is.

Each id marks a spot among a fixed number of them, 64 to a word. The words that
hold marks, which are few enough to be broadcast however many ids there are, go
to the tasks that read the table. Only rows on marked spots are joined with the
ids, and so only these are shuffled if there are many ids. Of the others one in
ten falls on a marked spot with 27 million ids. With far more, in the end all
do, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duneflow.llm.storage import stored

#: Spots for ids: at most 4 million words, or 64 MB, are broadcast.
SPOTS = 1 << 28


class Ids:
    """A written table of distinct ids in ``doc_id``, maybe with columns that belong to them."""

    def __init__(self, ids: DataFrame, name: str):
        self.table = stored(ids.distinct(), name)
        spots = self.table.select(_spot(F.col("doc_id")).alias("spot"))
        self._words = stored(spots.groupBy(F.shiftright("spot", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(spot & 63 AS int))")).alias("marks")), f"{name}-spots")

    def near(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Rows whose ``key`` may be among the ids, as ``row`` and ``doc_id``, and all others as they are."""
        held = rows.select(F.struct("*").alias("row"), key.alias("doc_id")).withColumn("spot", _spot(F.col("doc_id")))
        marked = F.coalesce(F.getbit("marks", F.col("spot").bitwiseAND(63)) == 1, F.lit(False))
        held = held.withColumn("word", F.shiftright("spot", 6)).join(F.broadcast(self._words), "word", "left")
        return held.where(marked).select("row", "doc_id"), held.where(~marked).select("row.*")

    def pick(self, rows: DataFrame, key: Column) -> DataFrame:
        """The ``rows`` whose ``key`` is among the ids."""
        near, _ = self.near(rows, key)
        return near.join(self.table, "doc_id", "left_semi").select("row.*")

    def leave_out(self, rows: DataFrame, key: Column) -> DataFrame:
        """The ``rows`` whose ``key`` is not among the ids, or null."""
        near, far = self.near(rows, key)
        return far.unionByName(near.join(self.table, "doc_id", "left_anti").select("row.*"))


def _spot(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(SPOTS - 1)
