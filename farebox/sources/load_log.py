"""The log of earlier load runs: one row per run of one layer for one month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ["landing", "bronze", "silver_cleansed", "silver_enriched", "gold", "export"]
LOG_COLUMNS = ["run_id", "landing_month", "layer", "started_at", "finished_at", "status"]


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        F.col("run_id").cast("bigint"), F.col("landing_month").cast("string"),
        F.col("layer").cast("string"), F.col("started_at").cast("timestamp"),
        F.col("finished_at").cast("timestamp"), F.col("status").cast("string"),
    )
