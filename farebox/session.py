"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders that one task writes to at once; it sorts the rows of any others.
OPEN_FOLDERS = 100


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse folder only if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; a session without one (a local test) gets a folder beside its tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """What runs or starts inside has ``key`` set to ``value``."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def unsorted_writes(spark: SparkSession):
    """Partitioned writes inside keep a file open for each folder.

    Otherwise every task first sorts its rows by folder, which takes many times
    the memory of the compressed rows and spills most of them to disk.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS))


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "farebox",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
