"""Landed trip files in the unified raw schema.

Monthly files drift: integer columns arrive as bigint or double, the
airport fee column changes case, and newer files add columns.  Each landed
source is read with its own file schema and conformed by name (ignoring
case) to the raw schema, then the sources are combined with ``unionByName``.
Reading each schema family separately avoids the failures of ``mergeSchema``
across incompatible numeric types, and keeps each scan's filters and column
pruning intact: the casts are projections above the scans, so Catalyst still
pushes pickup-time and landing-month predicates into every Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.joins import bounded_broadcast
from farebox.schema import LANDING_MONTH, RAW_COLUMNS


def conform_raw(df: DataFrame, keep: Sequence[str] = (LANDING_MONTH,)) -> DataFrame:
    """Project a landed file onto the raw schema.

    Columns are matched ignoring case and cast to the raw types (whole
    doubles become integers); raw columns the file lacks are NULL.  Columns
    in ``keep`` (the landing month by default) follow the raw columns.
    """
    by_lower: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in by_lower:
            raise ValueError(f"columns {by_lower[key]!r} and {name!r} differ only in case")
        by_lower[key] = name
    cols = []
    for name, sql_type in RAW_COLUMNS:
        source = by_lower.get(name.lower())
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.cast(sql_type).alias(name))
    for name in keep:
        source = by_lower.get(name.lower())
        if source is None:
            raise ValueError(f"landed file has no column {name!r}")
        cols.append(F.col(f"`{source}`").cast("string").alias(name))
    return df.select(*cols)


def read_landed(spark: SparkSession, paths: Iterable[str], where: Column | None = None) -> DataFrame:
    """Read landed trip sources (one path per file-schema family) as raw rows.

    ``where`` filters the rows of each source; it may use the file metadata column ``_metadata``.
    """
    frames = [conform_raw(df if where is None else df.filter(where)) for df in map(spark.read.parquet, paths)]
    if not frames:
        raise ValueError("no landed paths given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_month_folder(spark: SparkSession, landing_root: str, month: str) -> DataFrame:
    """Read one month's landed folder (``<landing_root>/<yyyy-MM>/``) as raw rows.

    The landing month is the folder's name.
    """
    df = spark.read.parquet(f"{landing_root.rstrip('/')}/{month}")
    return conform_raw(df.withColumn(LANDING_MONTH, F.lit(month)))


def read_month_folders(spark: SparkSession, landing_root: str, before: str | None = None) -> DataFrame:
    """Read the month folders under ``landing_root`` (those before a month, if given) as raw rows.

    Folders whose files share a schema are read in one scan, so there are as
    many scans as file layouts, whatever the number of months.  The landing
    month is the name of the folder a row was read from.
    """
    root = landing_root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{root}/[0-9][0-9][0-9][0-9]-[0-9][0-9]").select(_folder_month().alias("month")))
    months = sorted(r.month for r in files.distinct().collect() if before is None or r.month < before)
    if not months:
        raise FileNotFoundError(f"no month folders in {root}")
    layouts: dict[str, tuple[StructType, list[str]]] = {}
    for month in months:
        schema = spark.read.parquet(f"{root}/{month}").schema
        layouts.setdefault(schema.json(), (schema, []))[1].append(f"{root}/{month}")
    frames = [conform_raw(spark.read.schema(schema).parquet(*folders).withColumn(LANDING_MONTH, _folder_month()))
              for schema, folders in layouts.values()]
    return reduce(DataFrame.unionByName, frames)


def _folder_month() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2})/[^/]*$", 1)


def landed_months(landed: DataFrame) -> DataFrame:
    """Distinct landing months present in the landed rows."""
    return landed.select(LANDING_MONTH).distinct()


def scan_months(landed: DataFrame, months: Sequence[str]) -> DataFrame:
    """Rows of the listed landing months; a month that was never landed is an error.

    The month filter is an ``IN`` predicate on the landing month, which the
    Parquet readers receive as a pushed filter.  The presence check is one
    aggregate over the filtered rows, returning at most ``len(months)`` rows.
    """
    wanted = sorted(set(months))
    rows = landed.filter(F.col(LANDING_MONTH).isin(wanted))
    found = {r[0] for r in rows.select(LANDING_MONTH).distinct().collect()}
    missing = [m for m in wanted if m not in found]
    if missing:
        raise FileNotFoundError(f"months never landed: {', '.join(missing)}")
    return rows


def scan_new_months(landed: DataFrame, loaded_months: DataFrame) -> DataFrame:
    """Rows of landing months that are not in ``loaded_months`` (column ``landing_month``).

    A left anti join against the set of loaded months (broadcast after a size
    check); empty with the same columns when every month is loaded.
    """
    loaded = loaded_months.select(F.col(LANDING_MONTH).cast("string").alias(LANDING_MONTH)).distinct()
    return landed.join(bounded_broadcast(loaded), LANDING_MONTH, "left_anti").select(*landed.columns)
