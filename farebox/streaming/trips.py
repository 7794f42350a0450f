"""Streaming sources, transforms and sinks for landed trip files.

Every landed file layout is its own file stream (its schema is read from
the files already there), conformed by name to the raw schema, and the
streams are unioned.  Progress lives in a checkpoint folder per query, so a
stopped query resumes where it committed.  File sinks commit each batch
through their metadata log, so readers of the output see every committed
row exactly once and never the files of an unfinished batch;
``foreachBatch`` sinks overwrite exactly the partitions a batch recomputes,
so replaying a batch after a failure writes the same files again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farebox.functions.rounding import round_div_sql
from farebox.operators.cleanse import PICKUP, cleanse_trips, filter_range, stamp_processed
from farebox.operators.enrich import enrich_trips
from farebox.plans.lakehouse import JSON_OPTIONS
from farebox.schema import ENRICHED_NAMES, EXPORT_NAMES, LANDING_MONTH, RAW_NAMES, YEAR_MONTH
from farebox.session import setting, unsorted_writes
from farebox.sources.landed import conform_raw


# Bytes of new files that one micro-batch takes of each layout. Every batch commits its state and its output,
# so batches of a few files each would cost more than their rows.
BATCH_BYTES = 4 << 30


def landed_stream(spark: SparkSession, sources: Sequence[tuple[str, str]], bytes_per_trigger: int = BATCH_BYTES,
                  schemas: dict[str, StructType] | None = None) -> DataFrame:
    """Landed rows as a stream: one file stream per (folder, name pattern) layout.

    What matches the pattern may be a file or a folder of files, so monthly
    files can land in a table's folder under any name.
    A layout's file schema comes from ``schemas`` (by pattern) or from the
    files already landed under it.
    """
    streams = []
    for folder, pattern in sources:
        schema = (schemas or {}).get(pattern)
        if schema is None:
            schema = spark.read.parquet(f"{folder}/{pattern}").schema
        stream = (spark.readStream.schema(schema)
                  .option("maxBytesPerTrigger", bytes_per_trigger)
                  .parquet(f"{folder}/{pattern}*"))  # a glob, so the first file may still be to come
        streams.append(conform_raw(stream))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def cleansed_stream(landed: DataFrame, start: str, end: str) -> DataFrame:
    """Cleansed rows with pickups in ``[start, end)``, stamped with each batch's time."""
    return cleanse_trips(stamp_processed(filter_range(landed, PICKUP, start, end)))


def enriched_stream(landed: DataFrame, open_zones: DataFrame, start: str, end: str) -> DataFrame:
    """Cleansed and enriched rows, joined to the (static, broadcast) current zone versions."""
    return enrich_trips(cleansed_stream(landed, start, end), open_zones).select(*ENRICHED_NAMES)


def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    return setting(spark, "spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# ---------------------------------------------------------------------------- sinks

def write_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    """Append a stream to a file sink (exactly once through the sink's metadata log)."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if fmt == "json":
        writer = writer.options(**JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    with unsorted_writes(df.sparkSession):
        return writer.start()


def bronze_rows(landed: DataFrame) -> DataFrame:
    """Raw rows with the batch's write time."""
    return stamp_processed(landed).select(*RAW_NAMES, "processed_timestamp", LANDING_MONTH)


def export_rows(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn(YEAR_MONTH, F.date_format(PICKUP, "yyyy-MM")).select(*EXPORT_NAMES)


# ---------------------------------------------------------------------------- stateful aggregations

def daily_state_aggs() -> list:
    """Exact sums and counts per day, from which the daily measures are rounded."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
        F.count("passenger_count").alias("passenger_rows"),
        F.sum(F.col("trip_distance").cast("decimal(18,2)")).alias("distance"),
        F.count("trip_distance").alias("distance_rows"),
        F.sum(F.col("fare_amount").cast("decimal(18,2)")).alias("fares"),
        F.count("fare_amount").alias("fare_rows"),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
        F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("revenue"),
    ]


def daily_state(cleansed: DataFrame, key) -> DataFrame:
    """Exact running sums and counts per day: the state the daily measures are built from."""
    return cleansed.groupBy(key).agg(*daily_state_aggs())


def daily_measures_from_state(state: DataFrame) -> DataFrame:
    """The seven daily measures, rounded from the exact sums."""
    return state.select(
        "pickup_date", F.col("total_trips").cast("bigint"),
        F.expr(round_div_sql("passengers", "passenger_rows", 1)).alias("avg_passenger_per_trip"),
        F.expr(round_div_sql("distance", "distance_rows", 2)).alias("avg_distance_by_trip"),
        F.expr(round_div_sql("fares", "fare_rows", 2)).alias("avg_fare_per_trip"),
        "max_fare", "min_fare",
        F.round("revenue", 2).cast("double").alias("total_revenue"))


def upsert_days(path: str):
    """``foreachBatch`` writer replacing the day partitions a batch updated.

    In update mode a batch carries the full new state of every day it
    touched; dynamic partition overwrite replaces exactly those days, so a
    replayed batch rewrites the same partitions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (daily_measures_from_state(batch).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(path))
    return write


def merge_into_partitions(path: str, staging: str, keys: Sequence[str], partition_col: str):
    """``foreachBatch`` writer merging updated rows into a table partitioned by ``partition_col``.

    In update mode a batch holds the full new state of every key it changed.
    For the partitions the batch touches, the stored rows of other keys are
    kept, the batch's rows replace the rest, and the merged partitions are
    written to one staging folder, then swapped in with dynamic partition
    overwrite.  Untouched partitions are never read or rewritten, and a
    replayed batch produces the same files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        touched = batch.select(partition_col).distinct()
        merged = batch
        try:
            stored = spark.read.parquet(path).join(touched, partition_col, "left_semi")
            merged = stored.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        # One task for each partition value, so that a partition is one file and not one per task.
        merged.repartition(partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
        batch.unpersist()
    return write
