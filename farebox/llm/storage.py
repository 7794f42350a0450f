"""Intermediate tables kept on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's checkpoint folder, which every executor can read."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    The result no longer depends on the steps that made it, so a lost executor
    costs a read, not a recomputation, and its columns can be pruned.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` on shared storage with a key of its own for every row, and the name of that column.

    The keys are written once, so every later read and join sees the same ones.
    """
    key = f"row_key_{uuid.uuid4().hex[:12]}"
    return stored(df.withColumn(key, F.monotonically_increasing_id()), name), key
