"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.sources.catalog import written

# Some 10 MB of list sizes.
BROADCAST_KEYS = 100_000


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: each node of ``edges`` (longs ``a, b``) with the smallest
    node that it can reach.

    Large-star and small-star steps take turns: each hangs the neighbours of a
    node below the smallest one until every component is a star, which takes a
    number of rounds near the logarithm of its size. Minima are aggregated
    before they are joined back, so a node with very many neighbours is never
    gathered in one task. Loops, repeated edges and an empty table are fine.
    """
    links = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), "edges")
    while True:
        # Large star: larger neighbours of a node go to the smallest of its neighbours and itself.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # All nodes are in ``lowest``. A left join never broadcasts its left side: edges compress so well
        # that their files look small enough for it while the driver can't hold the rows.
        large = both.where("b > a").join(lowest, "a", "left").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Small star: smaller neighbours and the node itself go to the smallest.
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(lowest.select("a", F.col("low").alias("b"))).distinct())
        new = written(small, "edges")
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = new


def split_lists(postings: DataFrame, key: list[str], member: str, block: int) -> DataFrame:
    """Rows of an index (``key``, ``member`` and more) ready to be compared list by list.

    Keys with one member go. A list of more than ``block`` members is cut into
    random blocks, and each pair of blocks becomes a list of its own, named by
    ``_low`` and ``_high``; any two members still meet, and no list holds more
    than about twice ``block`` rows. ``_side`` tells the two blocks apart, and
    ``_home`` marks rows in the one list where pairs inside their block count.
    """
    sizes = written(postings.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1"), "list-sizes")
    # An exploded index is far larger than the planner takes it for, so the side to broadcast isn't left to it.
    join = "broadcast" if sizes.count() <= BROADCAST_KEYS else "merge"
    blocks = F.ceil(F.col("_n") / block).cast("int")
    dealt = postings.join(sizes.hint(join), key).withColumn("_blocks", blocks).withColumn(
        "_block", F.pmod(F.xxhash64(member, F.lit("block")), F.col("_blocks")).cast("int"))
    # With several blocks a list of one block alone is not needed: its pairs meet in any other.
    partners = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: (F.col("_blocks") == 1) | (other != F.col("_block")))
    return (dealt.withColumn("_other", F.explode(partners))
            .withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other"),
                          "_side": F.col("_block") < F.col("_other"),
                          "_home": F.col("_other") == (F.col("_block") + 1) % F.col("_blocks")})
            .drop("_n", "_blocks", "_block", "_other"))
