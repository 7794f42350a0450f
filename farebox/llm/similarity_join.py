"""Join of documents whose sets of word shingles are alike, by prefixes and combinations of their members.

All sets are put into one order of members, very common ones last. Two sets that
are alike cannot differ in the whole beginning of either, so they share
something there. A rare member is an index key by itself. Members that occur in
many beginnings say little alone, so two of them make a key; beginnings are
extended until alike sets must share such a pair. Members only pair up within
classes, which keeps the number of pairs in proportion to a set's size.

Sets that meet under a key are compared by small marks first, which leaves few
that are not alike. The full sets then decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.components import connected_components
from farebox.llm.near_duplicates import shingle_sets
from farebox.llm.storage import stored
from farebox.llm.words import mix
from farebox.operators.joins import bounded_broadcast

# A member in more beginnings than this is frequent.
RARE = 4
# Cells that count members roughly, to tell very common ones; a cell counts from this many times the mean.
CELL_BITS, COMMON = 20, 4
# Sets under one key, and members of sets of one cluster, that a task compares with each other or with another such block.
BLOCK_SETS, BLOCK_MEMBERS = 4000, 1_500_000
# Members of a set for each class in which frequent members pair up.
_CLASS = 16
# Bits of a mark. A mark looks at half to all as many members; a pair at the limit is missed with a chance below 1e-8.
_MARK_BITS = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Overlap(NamedTuple):
    """Two documents link if ``100 * common >= percent * joint`` over sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def spare(self, size: int) -> int:
        """Members that a set of this size may have beyond those it shares with one alike."""
        return (100 - self.percent) * size // 100

    def levels(self, size: int) -> list[int]:
        """Levels at which a set is indexed; sets that are alike have one in common, however their sizes differ."""
        return sorted({size.bit_length(), (100 * size // self.percent).bit_length()})

    def most_apart(self, a: int, b: int) -> int:
        """Members that two sets of these sizes may not share if they are alike."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)


def _classes(level: int) -> int:
    """Number of classes within which frequent members of sets of a level pair up."""
    return max(1, (1 << (level - 1)) // _CLASS)


def _thinned(level: int) -> int:
    """A mark of this level looks at one of so many members."""
    return max(1, (1 << level) // _MARK_BITS)


def _cell_counts(words: int):
    """Per task: number and count of cells that stand out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, members, _ in shingle_sets(batch.column(0), words):
                counts += np.bincount((members >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(counts))
        cells = np.flatnonzero(counts > COMMON * (counts.mean() + 1))
        yield pa.record_batch({"cell": cells, "n": counts[cells]})
    return run


def beginning(members: np.ndarray, levels: np.ndarray, overlap: Overlap) -> np.ndarray:
    """The first members of a set in the common order, enough to share a rare one or a pair with every set alike."""
    level = levels[(members >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    if level.any():
        members = members[np.argsort(level, kind="stable")]
    needed, length = overlap.spare(len(members)) + 1, 0
    for classes in map(_classes, overlap.levels(len(members))):
        # The first member of a class has none to pair with; every further one counts.
        _, first = np.unique(members[:needed + classes] % np.uint64(classes), return_index=True)
        paired = np.ones(min(needed + classes, len(members)), np.int64)
        paired[first] = 0
        length = max(length, int(np.searchsorted(np.cumsum(paired), needed)) + 1)
    return members[:length]


def parities(members: np.ndarray, bits: int) -> bytes:
    """One bit for every place of a table: whether an odd number of members falls there."""
    places = (members >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def mark(members: np.ndarray, level: int) -> bytes:
    """Parities of a part of the members, the same part for all sets of a level."""
    return parities(members[members & np.uint64(_thinned(level) - 1) == 0], _MARK_BITS)


def _sets(overlap: Overlap, levels: np.ndarray):
    """doc_id, text -> doc_id, set size, digest, a mark per level, and the beginning: members to count and common ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, marks, counted, common = [], [], [], [], []
            for _, members, starts in shingle_sets(batch.column(1), overlap.words):
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    own = members[a:b]
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own, digest_size=16).digest() if len(own) else None)
                    marks.append([mark(own, level) for level in overlap.levels(len(own))])
                    first = beginning(own, levels, overlap) if len(own) else own
                    known = levels[(first >> np.uint64(64 - CELL_BITS)).astype(np.int64)] > 0
                    counted.append(first[~known].view(np.int64))
                    common.append(first[known].view(np.int64))
            lists = pa.list_(pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "marks": pa.array(marks, pa.list_(pa.binary())), "counted": pa.array(counted, lists), "common": pa.array(common, lists)})
    return run


def _pairs(members: np.ndarray, classes: int) -> np.ndarray:
    """A hash for every two members of the same class."""
    members = np.sort(members)
    own = members % np.uint64(classes)
    order = np.argsort(own, kind="stable")
    members, own, found = members[order], own[order], [members[:0]]
    for shift in range(1, len(members)):
        same = own[shift:] == own[:-shift]
        if not same.any():
            break
        found.append(mix(members[:-shift][same] * _STEP + members[shift:][same]))
    return np.concatenate(found)


def _keys(overlap: Overlap):
    """Index keys of every set: at each level its rare members, and pairs of its frequent members of one class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, levels, marks = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], []
            columns = (batch.column(name).to_pylist() for name in ("n_shingles", "marks", "rare", "frequent"))
            for row, (size, own, rare, frequent) in enumerate(zip(*columns, strict=True)):
                rare, frequent = (np.array(members, np.int64).view(np.uint64) for members in (rare, frequent))
                for level, of_level in zip(overlap.levels(size), own, strict=True):
                    found = np.concatenate([rare, _pairs(frequent, _classes(level))])
                    keys.append(mix(found + np.uint64(level)))
                    rows.append(np.full(len(found), row))
                    levels += [level] * len(found)
                    marks += [of_level] * len(found)
            rows = pa.array(np.concatenate(rows))
            yield pa.record_batch({"key": np.concatenate(keys).view(np.int64), "doc_id": batch.column("doc_id").take(rows),
                                   "size": batch.column("n_shingles").take(rows), "level": pa.array(levels, pa.int32()), "mark": pa.array(marks, pa.binary())})
    return run


def _forest(nodes: list, near: Callable[[int, list], list[bool]]) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects. Each node is compared only with nodes that no walk has reached yet."""
    links, left = [], nodes
    while left:
        queue, left = [left[0]], left[1:]
        while queue and left:
            node = queue.pop()
            reached = near(node, left)
            found = [other for other, hit in zip(left, reached, strict=True) if hit]
            links += [(node, other) for other in found]
            queue += found
            left = [other for other, hit in zip(left, reached, strict=True) if not hit]
    return links


def _candidates(overlap: Overlap):
    """Links between sets that meet under a key and may be alike. Rows come sorted by key."""
    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        if len(rows) == 1:
            return []
        _, ids, sizes, levels, marks = zip(*rows, strict=True)
        marks, thinned = [int.from_bytes(own, "little") for own in marks], _thinned(levels[0])

        def near(node: int, others: list[int]) -> list[bool]:
            own, size, result = marks[node], sizes[node], []
            for other in others:
                apart = overlap.most_apart(size, sizes[other])
                seen = apart / thinned
                limit = seen if thinned == 1 else seen + 7 * seen ** 0.5 + 3
                result.append(abs(size - sizes[other]) <= apart and (own ^ marks[other]).bit_count() <= limit)
            return result
        return [(ids[i], ids[j]) for i, j in _forest(list(range(len(rows))), near)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in batches:
            found = set()
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if group and group[0][0] != row[0]:
                    found.update(links(group))
                    group = []
                group.append(row)
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
        a, b = zip(*found, strict=True) if (found := links(group)) else ((), ())
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _confirmed(overlap: Overlap):
    """Links between texts of one cluster, decided by their full sets."""
    def run(table: pa.Table) -> pa.Table:
        column = table.column("text").combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
        sets = [members[a:b] for _, members, starts in shingle_sets(column, overlap.words)
                for a, b in zip(starts[:-1], starts[1:], strict=True)]
        sizes = [len(own) for own in sets]
        bits = 1 << min(max(sizes).bit_length(), 12)
        marks = [int.from_bytes(parities(own, max(bits, 8)), "little") for own in sets]

        def near(node: int, others: list[int]) -> list[bool]:
            own, size, result = sets[node], sizes[node], []
            for other in others:
                apart = overlap.most_apart(size, sizes[other])
                hit = abs(size - sizes[other]) <= apart and (marks[node] ^ marks[other]).bit_count() <= apart
                if hit:
                    places = np.minimum(np.searchsorted(own, sets[other]), size - 1)
                    common = int(np.count_nonzero(own[places] == sets[other]))
                    hit = 100 * common >= overlap.percent * (size + sizes[other] - common)
                result.append(hit)
            return result

        ids = table.column("doc_id").to_pylist()
        links = [(ids[i], ids[j]) for i, j in _forest(sorted(range(len(ids)), key=ids.__getitem__), near)]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _block_pairs(row, blocks) -> F.Column:
    """Where a row goes so that it meets every row of its group: its own block (by a hash of ``row``) with each block."""
    own = F.pmod(F.xxhash64(row), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))


def join_alike(documents: DataFrame, overlap: Overlap = Overlap()) -> DataFrame:
    """Link all documents whose shingle sets are alike and name each one's class.

    ``documents`` needs ``doc_id`` (integer, unique; rows without it are left
    out) and ``text``; other columns are ignored. Returns per document
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (smallest
    ``doc_id`` that links lead to, itself included). A text with too few words
    for a shingle has one, all its words; a null, empty or blank text has none
    and links with nothing; texts with equal sets always link. An empty table
    gives an empty result.

    Equal sets are merged first. Alike sets always share a key. Groups under one
    key, and clusters, are cut into blocks of bounded size, and each pair of
    blocks is compared on its own. ``percent`` must be above 50.
    """
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "text").filter("doc_id is not null")
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    for cell, n in rows.select("text").mapInArrow(_cell_counts(overlap.words), "cell long, n long").groupBy(
            "cell").agg(F.sum("n")).collect():
        levels[cell] = int(n).bit_length()

    sets = stored(rows.mapInArrow(_sets(overlap, levels), "doc_id long, n_shingles long, digest binary, "
                                  "marks array<binary>, counted array<long>, common array<long>"), "shingle-sets")
    firsts = sets.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = stored(firsts, "first-of-each-set")
    copies = sets.select("doc_id", "digest").join(firsts, "digest", "left").filter(
        "first_id is null or doc_id > first_id").select("doc_id")
    distinct = sets.drop("digest").join(bounded_broadcast(stored(copies, "copies")), "doc_id", "left_anti")

    holding = F.count("*").over(Window.partitionBy("member"))
    shared = distinct.select("doc_id", F.explode("counted").alias("member")).withColumn("holding", holding).filter(
        "holding > 1").groupBy("doc_id").agg(*(
            F.collect_list(F.when(F.col("holding") <= RARE if rare else F.col("holding") > RARE, F.col("member"))).alias(name)
            for name, rare in (("rare", True), ("frequent", False))))
    none = F.array().cast("array<long>")
    keyed = stored(distinct.select("doc_id", "n_shingles", "marks", "common").join(shared, "doc_id", "left").select(
        "doc_id", "n_shingles", "marks", F.coalesce("rare", none).alias("rare"),
        F.concat(F.coalesce("frequent", none), "common").alias("frequent")).mapInArrow(
        _keys(overlap), "key long, doc_id long, size long, level int, mark binary"), "keys")
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK_SETS).select(
        "key", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    met = keyed.join(bounded_broadcast(stored(crowded, "crowded-keys")), "key", "left").withColumn("pair", F.explode(
        _block_pairs(F.col("doc_id"), F.coalesce("blocks", F.lit(1).cast("long"))))).select(
        F.when(F.col("blocks").isNull(), F.col("key")).otherwise(F.xxhash64("key", "pair")).alias("key"),
        "doc_id", "size", "level", "mark")
    candidates = met.repartition("key").sortWithinPartitions("key").mapInArrow(_candidates(overlap), "a long, b long")
    clusters = connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    placed = sets.select("doc_id", "n_shingles").join(clusters, "doc_id")
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_MEMBERS).alias("blocks"))
    dealt = placed.join(blocks, "cluster").select(
        "doc_id", "cluster", F.explode(_block_pairs(F.col("doc_id"), F.col("blocks"))).alias("pair"))
    links = rows.join(dealt, "doc_id").select("doc_id", "text", "cluster", "pair.low", "pair.high").groupBy(
        "cluster", "low", "high").applyInArrow(_confirmed(overlap), "a long, b long")
    classes = connected_components(links).select(F.col("node").alias("first_id"), "component")

    named = firsts.join(classes, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
