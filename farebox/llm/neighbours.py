"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are brought to unit length and turned by fast Hadamard pseudo-rotations.
The signed axis nearest to the turned vector is its bucket, one for each of
several tables. A query probes its few nearest axes in every table, and exact
inner products rank what it finds there. As longer vectors have larger products
at the same angle, vectors are kept in bands of similar length, and a query
probes every band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

# Vectors of a band for which a bucket is searched as one part; more vectors make more parts.
PART_VECTORS = 50_000
_BLOCKS = "bucket int, part int, ids array<long>, vectors binary"


class Tables(NamedTuple):
    """``count`` tables with two buckets for each of ``axes`` axes; a query looks into ``probes`` buckets of each.

    More axes make smaller buckets and so cheaper searches; more tables and
    probes find more of the true neighbours.
    """

    count: int = 12
    axes: int = 32
    probes: int = 6


def _rotated(unit: np.ndarray, table: int, axes: int) -> np.ndarray:
    """The first ``axes`` coordinates of the vectors after three rounds of random signs and Hadamard transforms."""
    random = np.random.default_rng([0xC0DE, table])
    size = max(1 << (unit.shape[1] - 1).bit_length(), 1 << (axes - 1).bit_length())
    turned = np.zeros((len(unit), size))
    turned[:, :unit.shape[1]] = unit
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(unit), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            turned = turned.reshape(len(unit), size)
            half *= 2
    return turned[:, :axes]


def _usable(vector: Column) -> Column:
    """Not null, some component other than 0, none null, infinite or not a number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    rows = np.zeros((len(column), width))
    for row, vector in zip(rows, column, strict=True):
        values = vector.values.to_numpy(zero_copy_only=False)
        row[:len(values)] = values
    return rows


def _blocks(tables: Tables, width: int, bands: dict[int, tuple[int, int]], probes: int):
    """Vectors as blocks by bucket: one per table for candidates (``probes`` 0), several for queries.

    ``bands`` has the first part and the number of parts of each band; the third column names a candidate's band.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            band = np.zeros(len(ids), np.int64) if probes else batch.column(2).to_numpy()
            rows = []
            for table in range(tables.count):
                turned = _rotated(unit, table, tables.axes)
                nearest = np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")
                for probe in range(max(1, probes)):
                    place = band * 2 * tables.axes + nearest[:, probe]
                    for group in np.unique(place):
                        inside = place == group
                        of_band, bucket = divmod(int(group), 2 * tables.axes)
                        first, parts = (0, 1) if probes else bands[of_band]
                        rows.append((table * 2 * tables.axes + bucket, first + int(ids[inside][0]) % parts,
                                     ids[inside], vectors[inside].tobytes()))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            yield pa.record_batch([
                pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
                pa.array(columns[2], pa.list_(pa.int64())), pa.array(columns[3], pa.binary())],
                names=["bucket", "part", "ids", "vectors"])
    return run


def _best(k: int, width: int):
    """The ``k`` nearest candidates of every query of a bucket, by exact inner products in double precision."""
    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate([np.zeros(0, np.int64), *(i.values.to_numpy() for i in table.column("ids"))])
        vectors = b"".join(v.as_py() for v in table.column("vectors"))
        return ids, np.frombuffer(vectors, np.float64).reshape(-1, width)

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        asked, q = unpack(queries)
        ids, x = unpack(candidates)
        found: list[tuple[np.ndarray, ...]] = [(asked[:0], asked[:0], np.zeros(0))]
        for start in range(0, len(asked) if len(ids) else 0, 256):
            products = q[start:start + 256] @ x.T
            products[asked[start:start + 256, None] == ids] = -np.inf
            least = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(products), -np.inf)
            for query, vector, row, limit in zip(asked[start:], q[start:], products, least, strict=False):
                # A matrix product may round equal vectors differently, so close calls are settled one by one.
                near = np.flatnonzero((row > -np.inf) & (row >= limit - 1e-9 * (1 + abs(limit))
                                                         if np.isfinite(limit) else row > -np.inf))
                exact = (x[near] * vector).sum(axis=1)
                order = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(order), query), ids[near][order], exact[order]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: Tables = Tables()) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query, itself excluded.

    ``vectors`` needs ``vec_id`` (integer, unique, not null) and ``embedding``
    (an array of numbers); ``is_query`` picks the queries among its rows. A
    vector that is null, zero, or holds a null or non-finite component takes no
    part; missing components at the end of shorter vectors count as 0. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first, ties
    by smaller ``vec_id``. A query gets fewer than ``k`` rows only if there are
    no more candidates: those whose buckets hold too few are compared with all rows.

    Of vectors with equal components only the ``k + 1`` smallest ids can be in a
    result, so the others are set aside before the search.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("embedding"),
                            is_query.alias("asks")).filter(
                                F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    length = F.least(F.greatest(F.sqrt(squares), F.lit(1e-300)), F.lit(1e300))
    index = stored(usable.withColumn("copy", copy).filter(F.col("copy") <= k + 1).select(
        "vec_id", "embedding", length.alias("length")), "vectors")
    n, width, longest = index.agg(F.count("*"), F.max(F.size("embedding")), F.max("length")).first()
    width = width or 1
    # Band 0 holds the longest vector and those over half as long, band 1 those over a quarter, and so on.
    band = F.greatest(F.floor(F.log2(F.lit(longest or 1.0)) - F.log2("length")), F.lit(0).cast("long"))
    banded = index.select("vec_id", "embedding", band.alias("band"))
    bands, parts = {}, 0
    for number, size in sorted(banded.groupBy("band").count().collect()):
        bands[number] = parts, math.ceil(size / PART_VECTORS)
        parts += bands[number][1]
    queries = usable.filter("asks").select("vec_id", "embedding")

    def search(asked: DataFrame, probed: Tables, probes: int) -> DataFrame:
        candidates = banded.mapInArrow(_blocks(probed, width, bands, 0), _BLOCKS)
        wanted = asked.mapInArrow(_blocks(probed, width, bands, probes), _BLOCKS).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))))
        matched = wanted.groupBy("bucket", "part").cogroup(candidates.groupBy("bucket", "part")).applyInArrow(
            _best(k, width), "query_id long, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return matched.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score")

    found = stored(search(queries, tables, tables.probes), "neighbours")
    full = found.filter(F.col("rank") == min(k, (n or 1) - 1)).select(F.col("query_id").alias("vec_id"))
    short = stored(queries.join(full, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    # One axis has two buckets; probing both compares with every row.
    everything = search(short, Tables(count=1, axes=1, probes=2), 2)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(everything)
