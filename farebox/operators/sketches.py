"""Quantiles, distinct counts, heavy hitters and samples over trips.

All of them aggregate with bounded state per group: percentile maps keyed
by distinct value, HyperLogLog++ registers, quantile summaries, or a plain
count per key, each combined map-side before the shuffle, so a day or a
zone holding a third of all trips never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"


def fare_quantiles_exact_daily(enriched: DataFrame) -> DataFrame:
    """Exact lower median and 90th percentile of fare per pickup date.

    ``percentile_disc`` returns the smallest value whose cumulative share
    reaches the fraction, i.e. a value from the data with no interpolation.
    Its buffer is a count per distinct fare, merged across tasks.
    """
    fares = enriched.filter(F.col("fare_amount").isNotNull())
    return (fares.groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("fares"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fare_amount)").alias("p50_fare"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY fare_amount)").alias("p90_fare")))


# Relative rank error of the approximate quantiles: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles_daily(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of fare per date from a mergeable quantile summary.

    The rank error is at most ``n / accuracy``; the values returned occur in
    the data.
    """
    fares = enriched.filter(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (fares.groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("fares"), q.alias("_q"))
            .select("pickup_date", "fares", F.col("_q")[0].alias("p50_fare"), F.col("_q")[1].alias("p90_fare")))


# Sizes of the stored sketches: ranks within about 0.2 percent, distinct counts within about 1 percent.
QUANTILE_K, DISTINCT_LG_K = 2000, 14


def daily_sketches(trips: DataFrame) -> DataFrame:
    """One summary of bounded size per pickup date: trips, a quantile sketch of fares, a distinct sketch of zone pairs."""
    pair = F.concat_ws("-", F.coalesce("PULocationID", F.lit("")), F.coalesce("DOLocationID", F.lit("")))
    return trips.groupBy(F.col(PICKUP).cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double("fare_amount", QUANTILE_K).alias("fares"),
        F.hll_sketch_agg(pair, DISTINCT_LG_K).alias("pairs"))


def period_fare_profile(daily: DataFrame) -> DataFrame:
    """Fare quantiles and distinct zone pairs of every calendar month and week (from Monday), from daily sketches alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("pickup_date", name).alias("period_start"))
                                  for name in ("month", "week")]))
    merged = daily.withColumn("p", periods).groupBy("p.period", "p.period_start").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares", QUANTILE_K).alias("fares"),
        F.hll_union_agg("pairs").alias("pairs"))
    quantiles = [F.kll_sketch_get_quantile_double("fares", F.lit(share)).alias(f"p{share * 100:.0f}_fare") for share in (0.5, 0.9)]
    return merged.select("period", "period_start", "trips", *quantiles, F.hll_sketch_estimate("pairs").alias("approx_pairs"))


# Values that the frequent-items summary keeps track of: errors stay under a 250,000th of all rows.
TRACKED_ITEMS = 1_000_000


def shared_pickup_times(trips: DataFrame, least_share: float = 0.000075, least_trips: int = 4) -> DataFrame:
    """Pickup times that improbably many trips share, a sign of meters with a reset clock, with their approximate trips.

    A mergeable summary of frequent items counts the times, so memory does not
    grow with the number of different ones.
    """
    times = F.expr(f"approx_top_k({PICKUP}, {math.ceil(2 / least_share)}, {TRACKED_ITEMS})")
    found = trips.agg(F.count(PICKUP).alias("n"), times.alias("times")).select("n", F.explode("times").alias("t"))
    return found.filter((F.col("t.count") >= least_trips) & (F.col("t.count") >= least_share * F.col("n"))).select(
        F.col("t.item").alias(PICKUP), F.col("t.count").alias("approx_trips"))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_zone_pairs_daily(cleansed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct zone pairs per pickup date."""
    trips = cleansed.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    pair = F.struct("pu_location_id", "do_location_id")
    return (trips.groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.greatest(F.approx_count_distinct(pair, rsd), F.lit(1)).cast("bigint").alias("approx_pairs")))


def heavy_pickup_zones(landed: DataFrame, share: float = 0.045) -> DataFrame:
    """Pickup zones holding at least ``share`` of all rows with a pickup zone.

    One pass of partial counts per zone (a bounded table per task), then a
    filter against the total.  The counts are exact, well inside any
    approximation allowance, and the threshold sits between the shares that
    must and must not be reported.
    """
    rows = landed.filter(F.col("PULocationID").isNotNull())
    counts = rows.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("approx_trips"))
    # One row per zone: the total over them is a small window, not a pass over trips.
    keyed = counts.withColumn("_n", F.sum("approx_trips").over(Window.partitionBy()))
    return (keyed.filter(F.col("approx_trips") >= F.col("_n") * F.lit(share))
            .select(F.col("PULocationID").cast("int"), F.col("approx_trips").cast("bigint")))


def sampled_rows(fraction: float = 0.01, seed: int = 42) -> Column:
    """Filter for rows of files that keeps each with probability ``fraction``.

    A row's draw comes from the seed, its file's name and its place in the file,
    so the same files give the same sample however they are split into tasks,
    and repeated records are drawn independently.  Every stratum (vendor) keeps
    its own ``fraction`` with no pass over strata.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000))
    return draw < round(fraction * 1_000_000)
