"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. Links go from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has two integer columns, in either order of size; links of a node
    with itself and repeated links do no harm, nulls are left out. Large-star
    and small-star steps alternate until a pass changes nothing, which takes
    about the logarithm of the longest path. Each pass is checkpointed. A node
    with very many links is met by partial minima and joins that adaptive
    execution can split, never by one task that holds its links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a + b).alias("both"))
             .filter("both is not null and a > b").select("a", "b").distinct().checkpoint())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = found
        links = _small_star(_large_star(links)).checkpoint()
