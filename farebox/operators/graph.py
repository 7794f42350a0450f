"""Zone flow graph: trips as weighted links from pickup to dropoff zone.

Both algorithms iterate DataFrame joins over the aggregated link table (one
row per zone pair, bounded by zones squared, not by trips).  Each iteration
is cut from the previous one's lineage with ``checkpoint()`` into the
session's shared checkpoint folder, so a lost executor recomputes one step,
not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir

DAMPING = 0.85


def trip_links(cleansed: DataFrame) -> DataFrame:
    """``src, dst, w``: trips from pickup zone to dropoff zone (both ids non-NULL)."""
    trips = cleansed.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return (trips.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def _nodes(links: DataFrame) -> DataFrame:
    return (links.select(F.col("src").alias("id"))
            .union(links.select(F.col("dst").alias("id"))).distinct())


def zone_flow_rank(cleansed: DataFrame, damping: float = DAMPING, tol: float = 1e-12,
                   max_iter: int = 1000) -> DataFrame:
    """PageRank of zones over trip-weighted links, iterated to convergence.

    rank(v) = (1 - d) / N + d * (sum over u of rank(u) * w(u, v) / W(u)
    + mass of zones without outgoing trips / N).  Ranks sum to 1.  Each
    step is one job: the link table joined to the current ranks, grouped by
    destination, with the dangling mass as a scalar subquery in the same
    plan; the same action measures the L1 change.  A step reads the previous
    ranks three times, so each step is cached, then checkpointed from the
    cache to cut the plan before the next one.
    """
    spark = cleansed.sparkSession
    ensure_checkpoint_dir(spark)
    links = trip_links(cleansed).checkpoint()
    out_w = links.groupBy("src").agg(F.sum("w").alias("out_weight"))
    share = (links.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))).checkpoint()
    nodes = _nodes(links).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id int, rank double")
    senders = out_w.select(F.col("src").alias("id")).checkpoint()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for _ in range(max_iter):
        dangling = ranks.join(senders, "id", "left_anti").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (share.join(ranks.withColumnRenamed("id", "src"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("flow")))
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
        new = (nodes.join(flow, "id", "left").join(ranks.withColumnRenamed("rank", "old"), "id")
               .select("id", (base + F.lit(damping) * F.coalesce(F.col("flow"), F.lit(0.0))).alias("rank"), "old")
               .cache())
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        cut = new.select("id", "rank").checkpoint()
        new.unpersist()
        ranks = cut
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} steps")
    return ranks.select(F.col("id").cast("int").alias("location_id"), "rank")


def zone_link_groups(cleansed: DataFrame, divisor: int = 2000, max_iter: int = 1000) -> DataFrame:
    """Connected groups of zones linked by substantial two-way traffic.

    Two zones are linked when trips between them, both directions together,
    number at least T / ``divisor`` (T = trips with both ids).  Components
    come from minimum-label propagation: every zone takes the smallest label
    among itself and its neighbours until no label changes.
    """
    spark = cleansed.sparkSession
    ensure_checkpoint_dir(spark)
    links = trip_links(cleansed).checkpoint()
    total = links.agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    pairs = (links.filter(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w")
             .groupBy("a", "b").agg(F.sum("w").alias("w")))
    strong = pairs.filter(F.col("w") * divisor >= F.lit(total)).select("a", "b")
    edges = strong.union(strong.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = _nodes(links).select("id", F.col("id").alias("label")).checkpoint()
    for _ in range(max_iter):
        offered = (edges.join(labels.withColumnRenamed("id", "a"), "a")
                   .groupBy(F.col("b").alias("id")).agg(F.min("label").alias("offer")))
        new = (labels.join(offered, "id", "left")
               .select("id", F.least("label", F.coalesce("offer", "label")).alias("label")).checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), "id")
                   .filter(F.col("label") != F.col("old")).count())
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"{changed} zones still change their group after {max_iter} steps")
    return labels.select(F.col("id").cast("int").alias("location_id"), F.col("label").cast("int").alias("group_id"))
