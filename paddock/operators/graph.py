"""Connected components and shortest chains over DataFrames.

:func:`connected_components` takes an undirected graph as links. Two steps alternate until the links no longer change. The large-star step links
every larger neighbour of a node to the smallest node around it; the small-star
step does the same for the smaller neighbours and the node itself. Each step keeps
components as they are, and every one ends as a star around its smallest node. The
number of rounds grows with the logarithm of a component's size, so long chains need
few. Links are checkpointed every round, to the session's checkpoint folder, so
lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """``links`` has ``high`` > ``low``; the result too."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    centre = both.groupBy("node").agg(F.min("near").alias("least")).select(
        F.col("node").alias("low"), F.least("node", "least").alias("centre")
    )
    return links.join(centre, "low").select("high", F.col("centre").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    centre = links.groupBy("high").agg(F.min("low").alias("centre"))
    moved = links.join(centre, "high").where(F.col("low") != F.col("centre"))
    return (
        moved.select(F.col("low").alias("high"), F.col("centre").alias("low"))
        .unionByName(centre.select("high", F.col("centre").alias("low")))
        .distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    mixed = F.xxhash64("high", "low").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id of its component) of every linked node.

    ``edges`` has ``src`` and ``dst``; nodes without a link to another node do not
    appear. Links with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = _digest(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _digest(links)
        if after == before:
            break
        before = after
    centres = links.select(F.col("low").alias("id")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        centres.select("id", F.col("id").alias("component"))
    )


def _distinct_groups(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` (distinct ``member`` and ``group``) without groups of one, and with one group for each set of members."""
    # two checksums with different starts: groups that agree in both and in size have the same members
    marks = [F.sum(F.xxhash64(*start, "member").cast("decimal(20,0)")) for start in ((), (F.lit("b"),))]
    sets = rows.groupBy(group).agg(F.count("*").alias("size"), marks[0].alias("a"), marks[1].alias("b")).where("size > 1")
    kept = sets.groupBy("size", "a", "b").agg(F.min(group).alias(group)).select(group)
    return rows.join(kept.hint("merge"), group, "left_semi")


def shortest_chains(members: DataFrame, group: str, start: int, levels_per_checkpoint: int = 8) -> DataFrame:
    """The shortest chain from ``start`` to each ``member``, where members of one ``group`` are linked.

    Each round goes from the members found last to their groups, and on to members not found before.
    Groups are never turned into pairs, so a large one costs no more than its rows, and groups with the same
    members are followed once. Returns ``member``, ``links`` (0 for the start) and ``via``, the smallest member
    one link closer to the start.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    known = members.where(F.col("member").isNotNull()).select("member", group).distinct()
    # the size of rows is estimated from compressed files, so nothing but this hint keeps them from being broadcast
    rows = _distinct_groups(known.where(F.col(group).isNotNull()), group).checkpoint().hint("merge")
    found = spark.createDataFrame([(start, 0, None)], "member BIGINT, links INT, via BIGINT")
    found = newest = found.join(members.select("member").hint("merge"), "member", "left_semi").checkpoint()
    links = 0
    while not newest.isEmpty():
        links += 1
        reached = rows.join(newest.select("member"), "member").groupBy(group).agg(F.min("member").alias("via"))
        near = rows.join(reached, group).groupBy("member").agg(F.min("via").alias("via"))
        newest = near.join(found, "member", "left_anti").select("member", F.lit(links).alias("links"), "via").checkpoint()
        found = found.unionByName(newest)
        if links % levels_per_checkpoint == 0:
            found = found.repartition("member").checkpoint()  # else every round would add partitions
    return found
