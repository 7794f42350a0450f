"""Layered table storage on a shared file system.

Tables are Parquet (JSON for the export) folders under
``<root>/<layer>/<table>``, registered in the session catalog as external
tables of the databases ``bronze``, ``silver``, ``gold`` and ``export``
(with an optional prefix).  Facts carry a storage partition column:
``landing_month`` in bronze and the pickup ``year_month`` in silver and gold,
so a monthly run touches one partition folder and month filters prune.

A month is replaced by publishing it: its new rows are written to a fresh
folder under ``<table>/_loads``, for as many tables as belong together, and a
single note in ``<root>/ops/published`` then tells readers to take the month
from there.  Until that note is written they find the old rows in every table;
a run that dies before leaves folders that nobody reads.  The zone history, which
is also read while its successor is made, is replaced whole in the same way.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import unsorted_writes

LAYERS = ("bronze", "silver", "gold", "export", "ops")

# Which load holds a month of a table; the newest note counts, one without a load takes earlier ones back.
_PUBLISHED = "ops/published"
_NOTES = "layer string, name string, `column` string, value string, load string, published bigint"

# Microsecond timestamps in JSON, so values survive a round trip. Each row repeats all field names: compressed,
# an export takes less than a tenth of the space. Readers tell compressed files by their names.
JSON_OPTIONS = {
    "compression": "gzip",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def _escape_partition_value(value: str) -> str:
    """Escape a partition value the way Spark names partition folders."""
    specials = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in specials else ch for ch in value)


def _sql_text(value: str) -> str:
    """Escape text for a single-quoted SQL literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


class Load(NamedTuple):
    """The load that holds the current rows of a table: all of them, or those where ``column`` is ``value``."""

    layer: str
    name: str
    column: str | None
    value: str | None
    load: str | None

    def folder(self, table_path: str) -> str:
        part = f"/{self.column}={_escape_partition_value(self.value)}" if self.column else ""
        return f"{table_path}/_loads{part}/load={self.load}"


class Lakehouse:
    """Layer tables under one root folder, optionally registered in the catalog.

    Table names belong to one root.  The databases are called ``bronze``,
    ``silver`` and so on, after ``catalog_prefix`` if one is given.  Where
    another root has these databases already, a root without a prefix of its own
    gets names derived from its path, and one with a prefix is refused.  With
    ``catalog_prefix=None`` nothing is registered.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix
        self._layers_ready = False

    # ------------------------------------------------------------------ naming
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        """Name of a layer's database; it is created if absent."""
        self.ensure_layers()
        return f"{self.catalog_prefix}{layer}"

    def _taken(self, prefix: str) -> bool:
        """Whether a database with this prefix belongs to another root."""
        def place(uri: str) -> str:
            return unquote(urlparse(uri).path).rstrip("/")

        return any(self.spark.catalog.databaseExists(prefix + layer)
                   and place(self.spark.catalog.getDatabase(prefix + layer).locationUri) != place(f"{self.root}/{layer}")
                   for layer in LAYERS)

    def _listing(self, folders: str | list[str]) -> DataFrame:
        """Paths of the data files under folders (file metadata only, no contents)."""
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(folders).select("path"))

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table has any data file."""
        if self._loads(layer, name):
            return True
        try:
            return self._listing(self.path(layer, name)).limit(1).count() > 0
        except AnalysisException:
            return False

    def _loads(self, layer: str, name: str) -> list[Load]:
        """The published loads that hold a table's current rows (one per month at most)."""
        try:
            notes = self.spark.read.schema(_NOTES).json(f"{self.root}/{_PUBLISHED}")
        except AnalysisException:
            return []
        rows = notes.filter((F.col("layer") == layer) & (F.col("name") == name)).collect()
        latest = {(row["column"], row["value"]): row["load"] for row in sorted(rows, key=lambda row: row["published"])}
        return [Load(layer, name, *part, load) for part, load in latest.items() if load is not None]

    def _note(self, loads: Sequence[Load]) -> None:
        """Make loads current, all at once: the note is a single file."""
        rows = [(*load, time.time_ns() // 1000) for load in loads]
        self.spark.createDataFrame(rows, _NOTES).coalesce(1).write.mode("append").json(f"{self.root}/{_PUBLISHED}")

    def ensure_layers(self) -> None:
        """Create the layer databases if absent (once per lakehouse object)."""
        if self.catalog_prefix is None or self._layers_ready:
            return
        if self._taken(self.catalog_prefix):
            if self.catalog_prefix:
                raise ValueError(f"the databases {self.catalog_prefix}* belong to another root than {self.root}")
            self.catalog_prefix = f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}_"
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.catalog_prefix}{layer}` "
                           f"LOCATION '{self.root}/{layer}'")
        self._layers_ready = True

    def register(self, layer: str, name: str, fmt: str = "parquet", schema: T.StructType | None = None,
                 partition_by: Sequence[str] = ()) -> None:
        """(Re)point the catalog table ``<layer>.<name>`` at the folder.

        Given the schema, the table is declared with it; without, Spark
        infers it from the files' footers.
        """
        if self.catalog_prefix is None:
            return
        self.ensure_layers()
        table = f"`{self.database(layer)}`.`{name}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        loads = self._loads(layer, name)
        opts = dict(JSON_OPTIONS) if fmt == "json" else {}
        opts["path"] = next((load.folder(self.path(layer, name)) for load in loads if not load.column), self.path(layer, name))
        options = ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in opts.items())
        cols = ""
        if schema is not None:
            cols = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by and schema else ""
        self.spark.sql(f"CREATE TABLE {table} {cols} USING {fmt} OPTIONS ({options}){parts}")
        if parts:
            # A partitioned table reads no row by name until the catalog knows its partition folders.
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            self._point_partitions(table, [load for load in loads if load.column], partition_by)

    def _point_partitions(self, table: str, loads: Sequence[Load], partition_by: Sequence[str]) -> None:
        """Let a catalog table find published months in their load folders."""
        if not loads:
            return
        def spec(values: dict[str, str]) -> str:
            return "PARTITION (" + ", ".join(f"`{p}` = '{_sql_text(values[p])}'" for p in partition_by) + ")"

        def parsed(path: str) -> dict[str, str]:
            return {k: unquote(v) for k, _, v in (part.partition("=") for part in path.split("/")) if v}

        published = {(load.column, load.value) for load in loads}
        held = [parsed(row[0]) for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]
        old = [spec(values) for values in held if published & set(values.items())]
        if old:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(old)}")
        folders = self._listing([load.folder(self.path(load.layer, load.name)) for load in loads]).select(
            F.regexp_extract("path", "^(.*)/[^/]*$", 1)).distinct().collect()
        new = [f"{spec(parsed(row[0]))} LOCATION '{_sql_text(row[0])}'" for row in folders]
        if new:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")

    # ------------------------------------------------------------------ writes
    def _save(self, df: DataFrame, path: str, mode: str, fmt: str, partition_by: Sequence[str]) -> None:
        w = df.write.format(fmt).mode(mode)
        w = w.options(**JSON_OPTIONS) if fmt == "json" else w.option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        with unsorted_writes(self.spark):
            w.save(path)

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (),
                  fmt: str = "parquet") -> None:
        """Replace the whole table."""
        self._save(df, self.path(layer, name), "overwrite", fmt, partition_by)
        loads = self._loads(layer, name)
        if loads:
            self._note([load._replace(load=None) for load in loads])
        self.register(layer, name, fmt, df.schema, partition_by)

    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (),
               fmt: str = "parquet") -> None:
        """Append rows, creating the table if absent."""
        loads = {(load.column, load.value): load for load in self._loads(layer, name)}
        rest = df
        for column in {load.column for load in loads.values()}:
            # Rows of published months belong where those are read from now.
            values = [None] if column is None else [r[0] for r in df.select(column).distinct().collect()]
            for load in (loads[column, value] for value in values if (column, value) in loads):
                own = df if column is None else df.filter(F.col(column) == load.value).drop(column)
                rest = rest.limit(0) if column is None else rest.filter(F.col(column) != load.value)
                self._save(own, load.folder(self.path(layer, name)), "append", fmt, [p for p in partition_by if p != column])
        if None not in {load.column for load in loads.values()}:
            self._save(rest, self.path(layer, name), "append", fmt, partition_by)
        self.register(layer, name, fmt, df.schema, partition_by)

    def publication(self, column: str | None = None, value: str | None = None) -> Publication:
        """Replace the rows of several tables where ``column`` is ``value`` (or whole tables) at one stroke."""
        return Publication(self, column, value)

    def replace_partition(self, df: DataFrame, layer: str, name: str, column: str, value: str) -> None:
        """Replace the rows of one table where ``column`` is ``value``; other partitions are untouched.

        ``df`` may read the table itself.  An empty ``df`` leaves the partition empty.
        """
        publication = self.publication(column, value)
        publication.write(df.filter(F.col(column) == value), layer, name, [column])
        publication.publish()

    def replace(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace a whole table, which ``df`` may read itself."""
        publication = self.publication()
        publication.write(df, layer, name)
        publication.publish()

    # ------------------------------------------------------------------ reads
    def _reader(self, fmt: str, schema: T.StructType | None):
        reader = self.spark.read.format(fmt)
        if fmt == "json":
            reader = reader.options(**JSON_OPTIONS)
        return reader if schema is None else reader.schema(schema)

    def read(self, layer: str, name: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
        """The table's current rows: published months from their loads, everything else from the table's own folder."""
        path, loads = self.path(layer, name), self._loads(layer, name)
        if not loads:
            return self._reader(fmt, schema).load(path)
        column = loads[0].column
        if column is None:
            return self._reader(fmt, schema).load(loads[0].folder(path))
        try:
            own = self._reader(fmt, schema).load(path).withColumn(column, F.col(column).cast("string"))
        except AnalysisException:  # every month was published, so the folder holds no files of its own
            own = None
        published = self._reader(fmt, schema or (None if own is None else own.schema)).option("basePath", f"{path}/_loads").load(
            [load.folder(path) for load in loads]).withColumn(column, F.col(column).cast("string"))
        if own is None:
            return published.drop("load")
        own = own.filter(~F.coalesce(F.col(column).isin([load.value for load in loads]), F.lit(False)))
        return own.unionByName(published.select(own.columns))


class Publication:
    """New rows for one partition value, or for whole tables, that readers find in all tables at once.

    Everything is written to fresh folders first; :meth:`publish` makes it
    current.  Without that call nothing changes for anyone.
    """

    def __init__(self, lake: Lakehouse, column: str | None, value: str | None):
        self.lake, self.column, self.value = lake, column, value
        self.load = uuid.uuid4().hex[:12]
        self._written: list[tuple[Load, str, T.StructType, Sequence[str]]] = []

    def write(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
        """Write a table's new rows and return them as stored, for what is made from them."""
        load = Load(layer, name, self.column, self.value, self.load)
        folder = load.folder(self.lake.path(layer, name))
        rows = df.drop(self.column) if self.column else df
        self.lake._save(rows, folder, "error", fmt, [p for p in partition_by if p != self.column])
        self._written.append((load, fmt, df.schema, partition_by))
        stored = self.lake._reader(fmt, rows.schema).load(folder)
        return stored.withColumn(self.column, F.lit(self.value)).select(df.columns) if self.column else stored

    def publish(self) -> None:
        """Make all written rows current."""
        self.lake._note([load for load, *_ in self._written])
        for load, fmt, schema, partition_by in self._written:
            self.lake.register(load.layer, load.name, fmt, schema, partition_by)
