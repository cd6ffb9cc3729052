"""Places of rows in a sorted table, worked out by many tasks at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duneflow.llm.storage import stored


def numbered(rows: DataFrame, group: Column, *order: Column) -> DataFrame:
    """Number the rows of each group in the order of ``order``, from 0 and without gaps.

    Returns each row as ``row``, its ``group`` (never null), its place ``at``
    and the ``size`` of the group. Rows that tie on ``order`` stand in any
    order.

    Rows are dealt out to ranges of groups and places, so that one group may
    hold most rows. A range numbers its own; how many stand before it follows
    from the ranges' sizes, a table of few rows.
    """
    keys = [f"key{k}" for k in range(len(order))]
    held = stored(rows.select(F.struct("*").alias("row"), group.alias("group"), *[c.alias(k) for c, k in zip(order, keys)],
                              F.monotonically_increasing_id().alias("tie")), "to-number")
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(held.repartitionByRange(ranges, "group", *keys, "tie").withColumn("range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy("group")
    starts = ranged.groupBy("group", "range").agg(F.count("*").alias("n")).select(
        "group", "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("start"), F.sum("n").over(whole).alias("size"))
    within = Window.partitionBy("group", "range").orderBy(*keys, "tie")
    return (ranged.withColumn("place", F.row_number().over(within) - 1).join(starts, ["group", "range"])
            .select("row", "group", (F.col("start") + F.col("place")).alias("at"), "size"))
