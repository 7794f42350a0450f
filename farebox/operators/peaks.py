"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def peak_trips_under_way(trips: DataFrame, place: str = "PULocationID") -> DataFrame:
    """The most trips under way at one moment for each value of ``place``, and when.

    A trip is under way from its pickup up to, but not including, its dropoff;
    trips that end before they start, or at that moment, never are.  Returns
    ``peak_trips``, ``peak_start`` (the first moment with so many) and
    ``peak_end`` (the first moment after it with fewer).

    Starts and ends are netted per moment, then summed up in two levels: over
    the days of a place, and over the moments of each day.  So the moments of a
    busy place are spread over as many tasks as it has days.  Each moment also
    learns which one follows it, so one pass over the trips gives the peaks.
    """
    under_way = trips.filter(F.col(PICKUP) < F.col(DROPOFF))
    ends = F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"))))
    moments = (under_way.select(place, ends.alias("e")).groupBy(place, F.col("e.at").alias("at"))
               .agg(F.sum("e.change").alias("change")).filter("change <> 0").withColumn("day", F.to_date("at")))
    days = moments.groupBy(place, "day").agg(F.sum("change").alias("net"), F.min("at").alias("first"))
    in_order = Window.partitionBy(place).orderBy("day")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(F.col(place).alias("_place"), F.col("day").alias("_day"),
                          F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("open"),
                          F.lead("first").over(in_order).alias("next_day"))
    today = Window.partitionBy(place, "day").orderBy("at")
    # Both sides of the join read the same moments; an equality would filter one side, and they would be made twice.
    levels = (moments.withColumns({"risen": F.sum("change").over(today), "next": F.lead("at").over(today)})
              .join(opening, F.col(place).eqNullSafe(F.col("_place")) & F.col("day").eqNullSafe(F.col("_day")))
              .select(place, "at", (F.col("open") + F.col("risen")).alias("level"),
                      F.coalesce("next", "next_day").alias("until")))
    # Every moment changes the level, so the one after the peak's start has fewer.
    peak = F.min(F.struct((-F.col("level")).alias("below"), "at", "until"))
    return levels.groupBy(place).agg(peak.alias("peak")).filter("peak.below < 0").select(
        place, (-F.col("peak.below")).alias("peak_trips"), F.col("peak.at").alias("peak_start"),
        F.col("peak.until").alias("peak_end"))
