"""A manifest of a table as a hash tree, which proves single rows.

Every row is a leaf. The leaves of a group, such as a language, form a tree of
their own, whose top stands for the group; the groups' tops form one more tree,
whose top, the root, stands for the whole table. Whoever knows the root can
check a row with a few digests, without the rest of the table.

A level is built by joining nodes to their siblings: the first node of each run
of ``FANOUT`` works out the places of the others, looks their digests up there,
and becomes the parent. On the way back down each node takes from its parent the
runs that it and its ancestors stand in, which are its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duneflow.llm.ordering import numbered
from duneflow.llm.storage import stored

FANOUT = 8
PROOF = "array<struct<slot: int, run: array<string>>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values, each written with its length, so that no two rows are written alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings(proof: Column) -> Column:
    """The digests that a proof adds to a leaf, from the leaf's run up to the root's, left to right."""
    return F.flatten(F.transform(proof, lambda level: F.filter(level["run"], lambda _, at: at != level["slot"])))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof. It is the table's if the row is unchanged."""
    def parent(digest: Column, level: Column) -> Column:
        run = F.transform(level["run"], lambda other, at: F.when(at == level["slot"], digest).otherwise(other))
        return F.sha2(F.array_join(run, ""), 256)

    return F.aggregate(proof, leaf, parent)


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all groups that have several nodes: its nodes, with the ``run`` each was made of."""
    last = F.least(F.lit(FANOUT - 1).cast("long"), F.col("size") - F.col("at") - 1)
    firsts = (nodes.where((F.col("size") > 1) & (F.col("at") % FANOUT == 0))
              .select("group", "at", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("slot"))
              .withColumn("beside", F.col("at") + F.col("slot")))
    runs = (firsts.join(nodes.select("group", F.col("at").alias("beside"), "digest"), ["group", "beside"])
            .groupBy("group", "at", "size").agg(F.array_sort(F.collect_list(F.struct("slot", "digest"))).alias("run"))
            .withColumn("run", F.col("run.digest")))
    return runs.select("group", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"),
                       F.sha2(F.array_join("run", ""), 256).alias("digest"), "run")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all levels above them."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(levels[-1]), "tree-level"))
        most = -(-most // FANOUT)
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame | None = None) -> DataFrame:
    """The leaves with their ``proof`` and the digest of their group's ``top``, whose own proof is in ``tops``."""
    above = None
    for level in reversed(levels):
        alone = level.where("size = 1").withColumn("top", F.col("digest"))
        found = alone.withColumn("proof", F.array().cast(PROOF)) if tops is None else alone.join(tops, "group")
        if above is not None:
            parents = above.select("group", F.col("at").alias("parent"), F.col("run").alias("within"), "top", F.col("proof").alias("further"))
            step = F.struct((F.col("at") % FANOUT).cast("int").alias("slot"), F.col("within").alias("run"))
            below = (level.where("size > 1").withColumn("parent", F.floor(F.col("at") / FANOUT)).join(parents, ["group", "parent"])
                     .withColumn("proof", F.concat(F.array(step), "further")))
            found = below.select(*level.columns, "top", "proof").unionByName(found.select(*level.columns, "top", "proof"))
        above = found
    return above


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Build the hash tree over ``rows``, which have their hash in ``leaf``.

    Leaves stand in the order of the column ``order`` in their group; groups
    stand in the byte order of their names, a null group first. Adds
    ``subroot`` (the top of the row's group), ``root`` and ``proof``, for
    ``folded``. Columns that already have these names are replaced, all others
    stay. Equal rows are leaves of their own; rows that tie on ``order`` stand
    in the order of their hashes. An empty table gives no rows.
    """
    rows = rows.drop("subroot", "root", "proof")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = stored(numbered(rows, name, F.col(order), F.col("leaf")).withColumn("digest", F.col("row.leaf")), "leaves")
    levels = _levels(placed)
    tops = levels[0].where("size = 1").select("group", "digest")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("size = 1").select("group", "digest"))
    named = stored(numbered(tops, F.lit(""), F.col("group")).withColumn("digest", F.col("row.digest")), "groups")
    upper = _levels(named)
    root = upper[-1].select("digest").first()
    proofs = stored(_proven(upper).select("row.group", "proof"), "group-proofs")
    return _proven(levels, proofs).select("row.*", F.col("top").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"), "proof")
