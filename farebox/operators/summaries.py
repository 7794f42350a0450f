"""Gold and reporting aggregates over cleansed or enriched trips.

Every aggregate here groups by a low-cardinality key (a day, a month, a
vendor, a zone) and uses only algebraic aggregates, so Spark combines rows
map-side before the shuffle: a key holding a third of all rows costs one
partial row per task, not a third of the data in one reducer.  Money sums
are exact decimals; means and percentages are rounded half away from zero
from the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.rounding import q, round_div, round_div_sql, rounded_mean, rounded_pct, rounded_sum
from farebox.functions.time import year_month
from farebox.schema import FARE_COMPONENTS

PICKUP = "tpep_pickup_datetime"


def with_date(df: DataFrame, col: str = PICKUP, name: str = "pickup_date") -> DataFrame:
    return df.withColumn(name, F.col(col).cast("date"))


def with_year_month(df: DataFrame, col: str = PICKUP, name: str = "year_month") -> DataFrame:
    return df.withColumn(name, year_month(col))


def unnamed_zone_trips_monthly(enriched: DataFrame) -> DataFrame:
    """Per pickup month: trips whose pickup or dropoff zone got no name.

    A trip gets no name when its zone id is NULL, unknown to the zone
    dimension, or has no current version: gaps a dimension refresh should
    close.
    """
    counts = (enriched.groupBy(year_month(PICKUP).alias("year_month"))
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.count(F.when(F.col("pu_zone").isNull(), 1)).alias("unnamed_pickups"),
                   F.count(F.when(F.col("do_zone").isNull(), 1)).alias("unnamed_dropoffs")))
    return counts.withColumn("unnamed_pickup_pct", rounded_pct("unnamed_pickups", "trips"))


def round_measures(df: DataFrame, places: dict[str, int]) -> DataFrame:
    """Round columns half away from zero (``round``, not banker's ``bround``).

    Doubles are rounded as the exact decimals they print as.
    """
    out = df
    for name, digits in places.items():
        out = out.withColumn(name, F.round(F.col(name).cast("decimal(38,10)"), digits).cast("double"))
    return out


def daily_measures() -> list:
    """The seven daily measures of the gold summary."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        rounded_mean("passenger_count", 1, amount=False).alias("avg_passenger_per_trip"),
        rounded_mean("trip_distance", 2).alias("avg_distance_by_trip"),
        rounded_mean("fare_amount", 2).alias("avg_fare_per_trip"),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
        rounded_sum("total_amount", 2).alias("total_revenue"),
    ]


def daily_trip_summary(enriched: DataFrame) -> DataFrame:
    """One row per pickup date: trips, average passengers, distance and fare,
    fare extremes and revenue."""
    return (enriched
            .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
            .agg(*daily_measures()))


# What the daily measures are made of: sums, counts and extremes that add up over parts of a day's trips.
_TOTALS = {"passengers": ("passenger_count", "bigint"), "distance": ("trip_distance", "decimal(18,2)"),
           "fare": ("fare_amount", "decimal(18,2)"), "revenue": ("total_amount", "decimal(18,2)")}


def daily_parts(trips: DataFrame, *keys: str) -> DataFrame:
    """Per pickup date and ``keys``: trips, exact sums, counts of values and fare extremes, to be merged later."""
    totals = [part for name, (column, kind) in _TOTALS.items() for part in (
        F.sum(F.col(column).cast(kind)).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n"))]
    return trips.groupBy(F.col(PICKUP).cast("date").alias("pickup_date"), *keys).agg(
        F.count(F.lit(1)).alias("new_trips"), *totals, F.max("fare_amount").alias("max_fare"), F.min("fare_amount").alias("min_fare"))


def daily_revisions(parts: DataFrame, order: str) -> DataFrame:
    """The daily measures as they stood after each part, in order of the column ``order``.

    Each equals the measures of all trips up to that part: only sums and counts
    are added, rounding comes last.  A date has few parts, however many trips.
    """
    until = Window.partitionBy("pickup_date").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = {"total_trips": F.sum("new_trips"), "max_fare": F.max("max_fare"), "min_fare": F.min("min_fare")} | {
        f"{name}_{kind}": F.sum(f"{name}_{kind}") for name in _TOTALS for kind in ("sum", "n")}
    running = parts.select("pickup_date", order, "new_trips", *[value.over(until).alias(name) for name, value in sums.items()])
    return running.select(
        "pickup_date", order, "new_trips", "total_trips",
        round_div("passengers_sum", "passengers_n", 1).alias("avg_passenger_per_trip"),
        round_div("distance_sum", "distance_n", 2).alias("avg_distance_by_trip"),
        round_div("fare_sum", "fare_n", 2).alias("avg_fare_per_trip"), "max_fare", "min_fare",
        F.round("revenue_sum", 2).cast("double").alias("total_revenue"))


def daily_summary_by_vendor(enriched: DataFrame) -> DataFrame:
    return (enriched
            .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"), "vendor")
            .agg(*daily_measures()))


def revenue_by_vendor(enriched: DataFrame) -> DataFrame:
    """Unrounded exact revenue per vendor, smallest first (ties by vendor)."""
    out = enriched.groupBy("vendor").agg(F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("_rev"))
    return (out.select("vendor", F.col("_rev").cast("double").alias("total_revenue"), "_rev")
            .orderBy(F.col("_rev").asc_nulls_first(), F.col("vendor").asc())
            .drop("_rev"))


def monthly_counts(df: DataFrame, col: str = PICKUP) -> DataFrame:
    """Rows per ``yyyy-MM`` of ``col`` (NULL times form a NULL month), in month order."""
    return (df.groupBy(year_month(col).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("total_records"))
            .orderBy(F.col("year_month").asc_nulls_first()))


def monthly_counts_from_daily(daily: DataFrame) -> DataFrame:
    """Roll the daily summary up to months by summing ``total_trips``."""
    return (daily.groupBy(year_month("pickup_date").alias("year_month"))
            .agg(F.sum("total_trips").cast("bigint").alias("total_records"))
            .orderBy(F.col("year_month").asc_nulls_first()))


def monthly_kpis(enriched: DataFrame) -> DataFrame:
    """Trips, average fare, revenue and average distance per pickup month."""
    return (enriched.groupBy(year_month(PICKUP).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 rounded_mean("fare_amount", 2).alias("avg_fare"),
                 rounded_sum("total_amount", 2).alias("total_revenue"),
                 rounded_mean("trip_distance", 2).alias("avg_distance")))


def daily_series(daily: DataFrame, month: str) -> DataFrame:
    """Date, trips and revenue of one month of the daily summary, in date order."""
    first = F.to_date(F.lit(f"{month}-01"))
    return (daily.filter((F.col("pickup_date") >= first) & (F.col("pickup_date") < F.add_months(first, 1)))
            .select("pickup_date", "total_trips", "total_revenue")
            .orderBy("pickup_date"))


def vendor_mix(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("vendor")
            .agg(F.count(F.lit(1)).alias("trips"), rounded_mean("fare_amount", 2).alias("avg_fare"))
            .orderBy(F.col("trips").desc(), F.col("vendor").asc()))


def _share_of_total(counts: DataFrame, count_col: str, partition: list[str]) -> DataFrame:
    """Add ``share_pct``: 100 * count over the partition's total, exactly rounded.

    ``counts`` is already aggregated (one row per label), so the window sum
    runs over a handful of rows per partition, not over trips.
    """
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    out = counts.withColumn("_whole", total)
    return out.withColumn("share_pct", rounded_pct(q(count_col), "_whole")).drop("_whole")


def payment_share(enriched: DataFrame) -> DataFrame:
    counts = enriched.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return _share_of_total(counts, "trips", []).select("payment_type", "trips", "share_pct")


def vendor_monthly_share(enriched: DataFrame) -> DataFrame:
    counts = enriched.groupBy(year_month(PICKUP).alias("year_month"), "vendor").agg(
        F.count(F.lit(1)).alias("trips"))
    return _share_of_total(counts, "trips", ["year_month"]).select("year_month", "vendor", "trips", "share_pct")


def surcharge_revenue_monthly(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(year_month(PICKUP).alias("year_month"))
            .agg(rounded_sum("congestion_surcharge").alias("congestion"),
                 rounded_sum("airport_fee").alias("airport"),
                 rounded_sum("cbd_congestion_fee").alias("cbd"),
                 rounded_sum("tolls_amount").alias("tolls")))


def month_over_month_change(kpis: DataFrame) -> DataFrame:
    """Trips and revenue per month with the change from the calendar month before.

    The window runs over the monthly rows alone.  After a gap in the months
    the previous row is no neighbour, so its trips are left out.
    """
    w = Window.orderBy("year_month")
    month_before = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(F.lag("year_month").over(w) == month_before, F.lag("trips").over(w))
    return (kpis.select("year_month", "trips", "total_revenue", prev.alias("prev_trips"))
            .withColumn("trips_change_pct", rounded_pct("trips - prev_trips", "prev_trips")))


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def zone_pair_flows(cleansed: DataFrame) -> DataFrame:
    return (cleansed.groupBy("pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("trip_duration_mins").cast("bigint").alias("total_minutes"),
                 rounded_sum("total_amount").alias("total_revenue")))


def borough_daily_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(F.col(PICKUP).cast("date").alias("pickup_date"), "pu_borough")
            .agg(F.count(F.lit(1)).alias("trips"), rounded_sum("total_amount").alias("total_revenue")))


def hourly_demand_profile(enriched: DataFrame) -> DataFrame:
    """Trips and average fare by ISO weekday (1 Monday .. 7 Sunday) and hour."""
    weekday = ((F.dayofweek(PICKUP) + 5) % 7 + 1).cast("int")
    return (enriched.groupBy(weekday.alias("weekday"), F.hour(PICKUP).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), rounded_mean("fare_amount", 2).alias("avg_fare")))


def top_pickup_zones_monthly(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each month (ties by zone id).

    Counting first reduces the data to one row per (month, zone); the
    ranking window then sorts only those rows within each month.
    """
    counts = (cleansed.filter(F.col("pu_location_id").isNotNull())
              .groupBy(year_month(PICKUP).alias("year_month"), "pu_location_id")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("year_month").orderBy(F.col("trips").desc(), F.col("pu_location_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("year_month", "rank", "pu_location_id", "trips"))


def tip_rate_by_payment(enriched: DataFrame) -> DataFrame:
    tip_sum = "sum(CASE WHEN fare_amount > 0 THEN CAST(tip_amount AS decimal(18,2)) END)"
    fare_sum = "sum(CASE WHEN fare_amount > 0 THEN CAST(fare_amount AS decimal(18,2)) END)"
    return (enriched.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"),
                 round_div(tip_sum, fare_sum, 4).alias("tip_rate")))


def airport_trip_summary(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(year_month(PICKUP).alias("year_month"))
            .agg(F.count(F.when(F.col("airport_fee") > 0, 1)).alias("fee_trips"),
                 F.count(F.when(F.col("rate_type") == "JFK", 1)).alias("jfk_trips"),
                 F.count(F.when(F.col("rate_type") == "Newark", 1)).alias("newark_trips"),
                 rounded_sum("airport_fee").alias("fee_total")))


def duration_bucket(col: str = "trip_duration_mins") -> Column:
    """Lower bound of a trip's duration bucket: -1 for negatives, 5-minute
    buckets below two hours, 120 up to a day, 1440 for a day or more."""
    c = F.col(col)
    return (F.when(c < 0, F.lit(-1))
            .when(c < 120, (F.floor(c / 5) * 5))
            .when(c < 1440, F.lit(120))
            .otherwise(F.lit(1440))).cast("int")


def trip_duration_histogram(cleansed: DataFrame) -> DataFrame:
    return (cleansed.groupBy(duration_bucket().alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("trips")))


def fare_gap_sql() -> str:
    """SQL for total_amount minus the sum of its parts, as exact decimals (NULL parts as 0)."""
    parts = " + ".join(f"coalesce(CAST({c} AS decimal(18,2)), 0)" for c in FARE_COMPONENTS)
    return f"(coalesce(CAST(total_amount AS decimal(18,2)), 0) - ({parts}))"


def fare_component_mismatch(enriched: DataFrame) -> DataFrame:
    gap = F.expr(fare_gap_sql())
    return (enriched.withColumn("_gap", gap)
            .groupBy(year_month(PICKUP).alias("year_month"), "vendor")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(F.when(F.col("_gap") != 0, 1)).alias("mismatched"),
                 F.coalesce(F.max(F.abs("_gap")), F.lit(0)).cast("double").alias("max_abs_gap")))


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Trailing seven-day trips and revenue for each summary day.

    Each day's row is copied to the six following days (a fixed fan-out of
    seven), then grouped by the target day: a range sum that needs neither a
    join nor a window over all days in one task.  A target day counts only if
    its own row is among the copies.
    """
    spread = (daily.select("pickup_date", "total_trips",
                           F.col("total_revenue").cast("decimal(18,2)").alias("rev"))
              .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(6))))
              .select(F.date_add("pickup_date", F.col("k")).alias("pickup_date"), "k", "total_trips", "rev"))
    return (spread.groupBy("pickup_date")
            .agg(F.sum("total_trips").cast("bigint").alias("trips_7d"),
                 F.round(F.sum("rev"), 2).cast("double").alias("revenue_7d"), F.min("k").alias("nearest"))
            .filter("nearest = 0").drop("nearest"))


def zone_revenue_rank(enriched: DataFrame) -> DataFrame:
    """Pickup zones ranked by exact revenue within their borough (1, 1, 3 on ties)."""
    sums = (enriched.filter(F.col("pu_zone").isNotNull())
            .groupBy("pu_borough", "pu_zone")
            .agg(F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("_rev")))
    w = Window.partitionBy("pu_borough").orderBy(F.col("_rev").desc_nulls_last())
    return sums.select("pu_borough", "pu_zone", F.round("_rev", 2).cast("double").alias("revenue"),
                       F.rank().over(w).cast("int").alias("rank_in_borough"))


def borough_payment_rollup(enriched: DataFrame) -> DataFrame:
    """Rollup by pickup borough then payment type, with level labels.

    ``grouping_id`` tells a subtotal row (payment type rolled up) from a
    group whose key is NULL.
    """
    out = (enriched.rollup("pu_borough", "payment_type")
           .agg(F.count(F.lit(1)).alias("trips"), rounded_sum("total_amount").alias("total_revenue"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "borough_payment")
             .when(F.col("_gid") == 1, "borough").otherwise("all"))
    return out.select(level.alias("level"), "pu_borough", "payment_type", "trips", "total_revenue")


VENDOR_PIVOT_COLUMNS = {
    "creative": "Creative Mobile Technologies, LLC",
    "curb": "Curb Mobility, LLC",
    "myle": "Myle Technologies Inc ",
    "helix": "Helix",
    "unknown": "Unknown",
}


def borough_vendor_pivot(enriched: DataFrame) -> DataFrame:
    """Trips per pickup borough, one column per vendor label (fixed list, so no
    extra pass to discover pivot values)."""
    aggs = [F.count(F.when(F.col("vendor") == label, 1)).alias(name)
            for name, label in VENDOR_PIVOT_COLUMNS.items()]
    return enriched.groupBy("pu_borough").agg(*aggs)


def speed_outliers(cleansed: DataFrame, limit_mph: int = 100) -> DataFrame:
    """Trips faster than ``limit_mph`` on average, with the speed to one decimal.

    Distance is read as exact hundredths of a mile, so the test and the
    rounding are integer arithmetic.
    """
    secs = "timestampdiff(SECOND, tpep_pickup_datetime, tpep_dropoff_datetime)"
    cents = "CAST(CAST(trip_distance AS decimal(18,2)) * 100 AS decimal(38,0))"
    out = cleansed.withColumn("_secs", F.expr(secs)).withColumn("_cents", F.expr(cents))
    out = out.filter((F.col("_secs") > 0) & (F.col("_cents") * 36 > F.col("_secs") * limit_mph))
    return out.select("vendor", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
                      "pu_location_id", "do_location_id",
                      F.expr(round_div_sql("_cents * 36", "_secs", 1)).alias("mph"))
