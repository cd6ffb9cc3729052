"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duneflow.session import checkpoint_root


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has a link: columns ``node``, ``component``.

    ``links`` holds one undirected link per row in ``left`` and ``right``;
    repeated links, self links and links with a null end are allowed and the
    last two ignored. A component is named by its smallest node.

    Each round re-attaches every node's neighbours to the smallest node it can
    see, first its larger neighbours, then its smaller ones, so components turn
    into stars in about log(n) rounds. A round is two aggregations combined map
    side and two joins whose busy keys adaptive execution splits; its outcome
    is checkpointed to cut the lineage.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        edges = _smaller(_larger(edges)).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and an order-free hash."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _larger(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return (both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _smaller(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = (edges.join(least, "u").where(F.col("v") != F.col("low"))
             .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return moved.unionByName(least.select("u", F.col("low").alias("v"))).distinct()
