"""Zone lookup snapshots.

A snapshot is a full copy of the zone lookup as text columns
(``LocationID``, ``Borough``, ``Zone``, ``service_zone``).  Many snapshots
may be stored together, told apart by ``snapshot_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]


def read_zone_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read stored snapshots (the four text columns plus ``snapshot_date``)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in SNAPSHOT_COLUMNS],
                     F.col("snapshot_date").cast("date").alias("snapshot_date"))


# Keep values exactly: quotes are doubled, outer spaces stay, and an empty text
# (quoted) is told from NULL (nothing between the commas).
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EMPTY_TEXT = "\ue000"  # stands for a quoted empty text while a file is read


def write_zone_csv(snapshot: DataFrame, path: str) -> None:
    """Write one snapshot's four text columns as a zone lookup CSV with a header."""
    snapshot.select(*SNAPSHOT_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one zone lookup CSV with a header; every column stays text."""
    df = spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY_TEXT).csv(path)
    return df.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS])
