"""Near-duplicate documents by MinHash.

Documents are compared as sets of word shingles. Many universal hash minima
per set are cut into bands; sets that agree on a band are possible partners and
fall into one cluster. Inside a cluster, signatures pick the pairs worth a look
and the full sets decide. Connected components over the confirmed links give
the groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.storage import stored, with_row_keys
from farebox.llm.words import mix, text_slices, word_hashes

# Chance that banding misses a pair exactly at the wanted similarity.
MISS = 1e-6
# Shingles of one block of a cluster: what one task compares with itself or with another block.
BLOCK_SHINGLES = 1_500_000


class Likeness(NamedTuple):
    """Two documents are linked if ``100 * common >= percent * joint`` over sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80
    rows: int = 5

    @property
    def bands(self) -> int:
        """Bands needed so that a pair at the limit is missed with a chance of at most ``MISS``."""
        return math.ceil(math.log(MISS) / math.log1p(-((self.percent / 100) ** self.rows)))


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, all their distinct shingle hashes, and where each row's begin.

    A text with fewer than ``words`` words has one shingle, all of its words; one without words has none.
    """
    for part in text_slices(column):
        hashes, starts = word_hashes(part)
        lengths = np.diff(starts)
        grams = hashes.copy()
        for k in range(1, words):
            grams[:-k] = mix(grams[:-k] + hashes[k:] * np.uint64(2 * k + 1))
        sets = []
        for start, n in zip(starts[:-1].tolist(), lengths.tolist(), strict=True):
            if n >= words:
                sets.append(np.unique(grams[start:start + n - words + 1]))
            elif n:
                order = np.arange(3, 2 * n + 3, 2, dtype=np.uint64)
                sets.append(mix(np.sum(mix(hashes[start:start + n] * order), keepdims=True) + np.uint64(n)))
            else:
                sets.append(hashes[:0])
        yield part.first, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` minima per set of the universal hashes ``(a * x + b) >> 32``; all ones for an empty set."""
    random = np.random.default_rng(0xBA4D)
    a = random.integers(0, 2**64, count, dtype=np.uint64) | np.uint64(1)
    b = random.integers(0, 2**64, count, dtype=np.uint64)
    result = np.full((len(starts) - 1, count), 2**32 - 1, np.uint32)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        x = shingles >> np.uint64(32)
        for j in range(count):
            result[full, j] = np.minimum.reduceat(x * a[j] + b[j], starts[full]) >> np.uint64(32)
    return result


def _sketch(likeness: Likeness):
    """doc_id, text -> doc_id, set size, digest of the set, hash of each band (none for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for _, shingles, starts in shingle_sets(batch.column(1), likeness.words):
                found = signatures(shingles, starts, likeness.bands * likeness.rows).astype(np.uint64)
                found = found.reshape(len(found), likeness.bands, likeness.rows)
                keys = np.arange(likeness.bands, dtype=np.uint64) + np.zeros((len(found), 1), np.uint64)
                for k in range(likeness.rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, :, k])
                n = np.diff(starts)
                sizes.append(n)
                digests += [hashlib.blake2b(shingles[i:j], digest_size=16).digest() if i < j else None
                            for i, j in zip(starts[:-1], starts[1:], strict=True)]
                bands += [row if size else None for row, size in zip(keys.view(np.int64), n, strict=True)]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": np.concatenate([*sizes, np.zeros(0, np.int64)]),
                "digest": pa.array(digests, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})
    return run


def _links_within(likeness: Likeness):
    """Confirmed links of one task: all documents of a block, or those of two blocks.

    Walks each component from document to document and compares only with
    documents that no walk has reached yet, so it finds a spanning forest
    rather than all pairs.
    """
    slack = 6 * math.sqrt(0.25 / (likeness.bands * likeness.rows))

    def run(table: pa.Table) -> pa.Table:
        column = table.column("text").combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
        parts = list(shingle_sets(column, likeness.words))
        shingles = np.concatenate([p[1] for p in parts])
        sizes = np.concatenate([np.diff(p[2]) for p in parts])
        starts = np.append(0, np.cumsum(sizes))
        marks = np.concatenate([signatures(p[1], p[2], likeness.bands * likeness.rows) for p in parts])
        distinct, shingles = np.unique(shingles, return_inverse=True)
        wanted = np.zeros(len(distinct), bool)
        ids = table.column("doc_id").to_numpy()
        left = np.argsort(ids)
        links = []
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                doc = queue.pop()
                alike = (marks[left] == marks[doc]).mean(axis=1) >= likeness.percent / 100 - slack
                mine = shingles[starts[doc]:starts[doc + 1]]
                wanted[mine] = True
                reached = np.zeros(len(left), bool)
                for i in np.flatnonzero(alike):
                    other = left[i]
                    common = int(np.count_nonzero(wanted[shingles[starts[other]:starts[other + 1]]]))
                    reached[i] = 100 * common >= likeness.percent * (sizes[doc] + sizes[other] - common)
                wanted[mine] = False
                links += [(ids[doc], ids[i]) for i in left[reached]]
                queue += left[reached].tolist()
                left = left[~reached]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicate_groups(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    ``documents`` needs ``doc_id`` (integer, unique) and ``text``; other columns
    are ignored, and rows without ``doc_id`` are left out. Returns per document ``doc_id``, ``n_shingles``
    (size of its set), ``component_id`` (smallest ``doc_id`` of its group) and
    ``kept`` (it is that document). A null, empty or blank text has no shingle
    and stays alone; equal texts are always linked; an empty table gives an
    empty result.

    Equal sets are merged first, so thousands of copies cost as much as one.
    Clusters of possible partners are cut into blocks of bounded size, and each
    pair of blocks is one task.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    sketches = stored(rows.mapInArrow(
        _sketch(likeness), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    classes = sketches.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"),
        F.min("n_shingles").alias("n_shingles"))

    members = stored(classes.select("first_id", "n_shingles", "digest", "bands"), "distinct-sets")
    banded = members.select("first_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("first_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    partners = banded.join(leaders, "band").filter("first_id > leader").select("first_id", "leader")
    clusters = connected_components(partners)

    placed = members.select("first_id", "n_shingles").join(
        clusters.select(F.col("node").alias("first_id"), F.col("component").alias("cluster")), "first_id")
    blocks = placed.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("n_blocks"))
    dealt = placed.join(blocks, "cluster").withColumn("own", own).select(
        F.col("first_id").alias("doc_id"), "cluster",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1),
                              lambda other: F.struct(F.least("own", other).alias("low"),
                                                     F.greatest("own", other).alias("high")))).alias("pair"))
    links = (rows.join(dealt, "doc_id").select("doc_id", "text", "cluster", "pair.low", "pair.high")
             .groupBy("cluster", "low", "high").applyInArrow(_links_within(likeness), "a long, b long"))
    groups = connected_components(links)

    named = members.select("digest", "first_id").join(
        groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that of the smallest ``doc_id``, null last.

    Rows are told apart by a key of their own, so ``doc_id`` may be null or
    repeated. Texts without words are no copies of each other, but rows that
    repeat such a document's ``doc_id`` are.
    """
    keyed, key = with_row_keys(documents, "keyed-documents")
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"), likeness).select(
        F.col("doc_id").alias("row"), "component_id", (F.col("n_shingles") == 0).alias("blank"))
    ids = keyed.select(F.col(key).alias("row"), F.col("doc_id").cast("long").alias("id"))
    by_id = F.col("blank") & F.col("id").isNotNull()
    first = (ids.join(groups, "row")
             .groupBy(by_id.alias("by_id"), F.when(by_id, F.col("id")).otherwise(F.col("component_id")).alias("group"))
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias(key)))
    return keyed.join(first.select(key), key, "left_semi").drop(key)
