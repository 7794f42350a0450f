"""Removing text that already occurred, byte by byte, with sorted suffixes.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier. Most
suffixes of a corpus occur once and need no sorting: every string of that length
is filed under its least hashed gram, and strings filed under different grams
differ. Neighbouring strings under one gram form a stretch; a stretch equal to
an earlier one is decided whole. Only suffixes of the others are sorted, those of
a common gram in parts by where in the string the gram lies: each
task sorts its own, sends them front-coded, and a loser tree merges the sorted
runs without comparing again what they are known to share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.words import SLICE_BYTES, Slice, mix, text_slices

LENGTH, GRAM = 100, 32
_GRAMS = LENGTH - GRAM + 1
# Text bytes whose stretches, and whose suffixes, meet in one task.
SHARD_BYTES = 24_000_000
_PLACE = np.uint64((1 << 24) - 1)
_FILED = "shard int, grams binary, stretches binary, docs binary, starts binary, counts binary, grams_at binary"
_FOUND = "doc_id long, start long, count long, gram_at int, open_in int"
_RUNS = "shard int, text binary, places binary, shared binary, docs binary, starts binary, counts binary"
# Suffixes of a sorted run, and about how many are merged by one task.
_RUN, MERGED = 300_000, 3_000_000


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of strings under one gram: gram hash, hash of the whole stretch, first start, number of starts,
    and where the gram lies in the first string."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    hashes, step = values[data], 1
    while step < GRAM:
        hashes = hashes[:-step] * np.uint64(2 * step + 0x9E3779B97F4A7C15) + hashes[step:]
        step *= 2
    hashes = mix(hashes)
    least = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    step = 1
    while 2 * step <= _GRAMS:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(least) - (_GRAMS - step)], least[_GRAMS - step:])

    inside = np.zeros(len(data) + 1, np.int32)
    full = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - (LENGTH - 1), -1)
    inside = np.cumsum(inside)[:len(least)].astype(bool)
    changes = np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]), [True]])
    edges = np.flatnonzero(changes)
    first, after = edges[:-1], edges[1:]
    first, after = first[inside[first]], after[inside[first]]
    gram_at = ((least[first] - first.astype(np.uint64)) & _PLACE).astype(np.int64)
    gram = hashes[first + gram_at]
    stretch = (after - first).astype(np.uint64)
    for at in (first, after - 1):
        for k in (0, GRAM, 2 * GRAM, LENGTH - GRAM):
            stretch = mix(stretch * np.uint64(3) + hashes[at + k])
    return gram, stretch, first, after - first, gram_at


def _pieces(column: pa.Array) -> Iterator[tuple[Slice, int]]:
    """Runs of rows, a very long row in pieces that share ``LENGTH - 1`` bytes; and where the piece starts in its row."""
    for part in text_slices(column):
        if len(part.data) < LENGTH:
            continue
        if len(part.offsets) > 2 or len(part.data) <= 2 * SLICE_BYTES:
            yield part, 0
            continue
        for start in range(0, len(part.data) - LENGTH + 1, SLICE_BYTES):
            data = part.data[start:start + SLICE_BYTES + LENGTH - 1]
            yield Slice(part.first, data, np.array([0, len(data)])), start


def _file(shards: int):
    """doc_id, text -> stretches by shard; those repeated within a slice are decided at once, in shard -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part, base in _pieces(batch.column(1)):
                gram, stretch, first, count, gram_at = _windows(part.data, part.offsets)
                row = np.searchsorted(part.offsets, first, side="right") - 1
                doc, start = ids[part.first + row], first - part.offsets[row] + base
                shard = ((gram >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((start, doc, stretch, gram))
                again = np.zeros(len(order), bool)
                again[1:] = (gram[order][1:] == gram[order][:-1]) & (stretch[order][1:] == stretch[order][:-1])
                shard[order[again]] = -1
                order = order[np.argsort(shard[order], kind="stable")]
                cuts = np.flatnonzero(np.diff(shard[order], prepend=-2, append=shards))
                rows = [(int(shard[order[a]]), *(v[order[a:b]].astype(kind).tobytes() for v, kind in (
                    (gram, np.uint64), (stretch, np.uint64), (doc, np.int64), (start, np.int64), (count, np.int32),
                    (gram_at, np.uint8))))
                    for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                columns = list(zip(*rows, strict=True)) or [()] * 7
                yield pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      names=["shard", "grams", "stretches", "docs", "starts", "counts", "grams_at"])
    return run


def _column(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in table.column(name)), kind)


def _found(doc: np.ndarray, start: np.ndarray, count: np.ndarray, gram_at: np.ndarray | None = None,
           open_in: pa.Array | None = None) -> pa.Table:
    """Stretches that are repeated, or still open in a shard."""
    return pa.table({"doc_id": doc, "start": start.astype(np.int64), "count": count.astype(np.int64),
                     "gram_at": pa.nulls(len(doc), pa.int32()) if gram_at is None else gram_at.astype(np.int32),
                     "open_in": pa.nulls(len(doc), pa.int32()) if open_in is None else open_in})


def _decide(table: pa.Table) -> pa.Table:
    """Stretches with an equal earlier one (repeated), and first ones whose gram has other stretches (open)."""
    gram, stretch = _column(table, "grams", np.uint64), _column(table, "stretches", np.uint64)
    doc, start, count = (_column(table, n, k) for n, k in (("docs", np.int64), ("starts", np.int64), ("counts", np.int32)))
    order = np.lexsort((start, doc, stretch, gram))
    gram, stretch = gram[order], stretch[order]
    new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
    new = new_gram | np.concatenate([[True], stretch[1:] != stretch[:-1]])
    distinct = np.add.reduceat(new, np.flatnonzero(new_gram))
    wanted = ~new | (np.repeat(distinct, np.diff(np.append(np.flatnonzero(new_gram), len(gram)))) > 1)
    order = order[wanted]
    shard = pa.array(np.full(len(order), table.column("shard")[0].as_py(), np.int32), mask=~new[wanted])
    return _found(doc[order], start[order], count[order], _column(table, "grams_at", np.uint8)[order], shard)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text, open stretches -> their suffixes of ``LENGTH`` bytes, sorted and front-coded, by shard."""
    texts, stretches, waiting = [], [], 0
    for batch in batches:
        for doc, text, spans in zip(*batch.columns, strict=True):
            data, spans = np.frombuffer(text.as_py().encode(), np.uint8), spans.values
            start, count, shard = (spans.field(n).to_numpy() for n in ("start", "count", "open_in"))
            for i in range(0, len(start), 1000):
                part = slice(i, i + 1000)
                texts.append(data[_ranges(start[part], count[part] + (LENGTH - 1))])
                stretches.append(np.stack([shard[part], np.full(len(start[part]), doc.as_py()), start[part], count[part]]))
                waiting += int(count[part].sum())
                if waiting >= _RUN:
                    yield _front_coded(np.concatenate(texts), *np.concatenate(stretches, axis=1))
                    texts, stretches, waiting = [], [], 0
    if waiting:
        yield _front_coded(np.concatenate(texts), *np.concatenate(stretches, axis=1))


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def _front_coded(text: np.ndarray, shard: np.ndarray, doc: np.ndarray, start: np.ndarray,
                 count: np.ndarray) -> pa.RecordBatch:
    """One sorted run per shard. The text of a run's stretches is sent once; a suffix is where it starts
    in that text and how much it shares with the suffix before it."""
    length = count + (LENGTH - 1)
    order = np.argsort(shard, kind="stable")
    text = text[_ranges((np.cumsum(length) - length)[order], length[order])]
    shard, doc, start, count, length = (v[order] for v in (shard, doc, start, count, length))
    place = _ranges(np.cumsum(length) - length, count)
    owner = np.repeat(shard, count)
    suffix = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[place]
    order = np.argsort(suffix.view(f"S{LENGTH}").ravel(), kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    suffix = suffix[order]
    unlike = suffix[1:] != suffix[:-1]
    shared = np.concatenate([[0], np.where(unlike.any(axis=1), unlike.argmax(axis=1), LENGTH)])
    rows = []
    for one in np.unique(shard):
        a, b = np.searchsorted(shard, (one, one + 1))
        c, d = count[:a].sum(), count[:b].sum()
        e, f = length[:a].sum(), length[:b].sum()
        shared[c] = 0
        rows.append((int(one), text[e:f].tobytes(), (place[order[c:d]] - e).astype(np.uint32).tobytes(),
                     shared[c:d].astype(np.uint8).tobytes(), doc[a:b].tobytes(), start[a:b].tobytes(), count[a:b].tobytes()))
    columns = list(zip(*rows, strict=True))
    return pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                           names=["shard", "text", "places", "shared", "docs", "starts", "counts"])


def merge_runs(texts: list[bytes], places: list[list[int]], shared: list[bytes], length: int) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of strings of one length: yields the number of a run and the bytes that its next
    string shares with the string yielded before.

    The strings of run ``r`` start at ``places[r]`` in ``texts[r]``, and
    ``shared[r]`` says how much each shares with the one before it. The tree
    keeps for every loser how much it shares with the string that beat it. Of
    two strings, the one that shares more with the last winner is smaller; only
    equal shares are compared, and only from there on.
    """
    size = 1
    while size < len(texts):
        size *= 2
    steps = [zip(p, s, strict=True) for p, s in zip(places, shared, strict=True)]
    at, shares = [0] * size, [-1] * size  # a share of -1: the run is at its end

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's share becomes the one with the winner."""
        share = shares[a]
        if share != shares[b]:
            return (a, b) if share > shares[b] else (b, a)
        if share < 0:
            return a, b
        x, y, i, j = texts[a], texts[b], at[a], at[b]
        while share < length and x[i + share] == y[j + share]:
            share += 1
        if share < length and x[i + share] > y[j + share]:
            a, b = b, a
        shares[b] = share
        return a, b

    for run, step in enumerate(steps):
        at[run], shares[run] = next(step, (0, -1))
    losers, winners = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while shares[winner] >= 0:
        yield winner, shares[winner]
        at[winner], shares[winner] = next(steps[winner], (0, -1))
        if shares[winner] == length:
            continue  # equal to the last one: nothing can come before it
        node = (winner + size) // 2
        while node:
            loser = losers[node]
            if shares[winner] <= shares[loser]:
                winner, losers[node] = play(winner, loser)
            node //= 2


def _merge(table: pa.Table) -> pa.Table:
    """Starts of strings that equal an earlier one, among the sorted runs of a shard."""
    doc, start = [], []
    for row in table.select(["places", "docs", "starts", "counts"]).to_pylist():
        places = np.frombuffer(row["places"], np.uint32).astype(np.int64)
        docs, starts, counts = (np.frombuffer(row[n], np.int64) for n in ("docs", "starts", "counts"))
        begins = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
        stretch = np.searchsorted(begins, places, side="right") - 1
        doc.append(docs[stretch])
        start.append(starts[stretch] + places - begins[stretch])
    merged = np.fromiter((x for pair in merge_runs(
        table.column("text").to_pylist(), [np.frombuffer(p.as_py(), np.uint32).tolist() for p in table.column("places")],
        table.column("shared").to_pylist(), LENGTH) for x in pair), np.int64).reshape(-1, 2)
    # Equal strings have one number; the n-th string that a run gives is its n-th one.
    group = np.cumsum(merged[:, 1] < LENGTH)[np.argsort(merged[:, 0], kind="stable")]
    doc, start = np.concatenate(doc), np.concatenate(start)
    by = np.lexsort((start, doc, group))
    again = by[1:][group[by][1:] == group[by][:-1]]
    again = again[np.lexsort((start[again], doc[again]))]
    doc, start = doc[again], start[again]
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(doc)), bool),
                                         (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]))
    return _found(doc[new], start[new], np.diff(np.append(new, len(doc))))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text, repeated starts -> removed byte ranges and what is left of the text."""
    for batch in batches:
        rows = []
        for _, text, spans in zip(*batch.columns, strict=True):
            data = text.as_py().encode()
            covered = np.zeros(len(data) + 1, np.int32)
            if spans.is_valid:
                first, count = spans.values.field("start").to_numpy(), spans.values.field("count").to_numpy()
                np.add.at(covered, first, 1)
                np.add.at(covered, first + count + (LENGTH - 1), -1)
            gone = np.cumsum(covered) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False))
            rows.append((len(data), [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)],
                         np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()))
        columns = list(zip(*rows, strict=True)) or [()] * 3
        yield pa.record_batch([batch.column(0), pa.array(columns[0], pa.int64()),
                               pa.array(columns[1], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                               pa.array(columns[2], pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])


def _in_parts(unsure: DataFrame, shards: int) -> DataFrame:
    """Cut the open stretches of large shards, so that a task merges a bounded share of a common gram's suffixes.

    Equal strings hold their least gram at the same place, so each part takes
    a range of places and no string is compared with those of another part.
    """
    sizes = unsure.groupBy("open_in").agg(F.least(F.lit(_GRAMS), F.ceil(F.sum("count") / MERGED)).cast("int").alias("parts"))
    part = unsure.join(F.broadcast(sizes), "open_in").withColumn("part", F.explode(F.expr(
        f"sequence((gram_at - count + 1) * parts div {_GRAMS}, gram_at * parts div {_GRAMS})")))
    # The gram's place falls by one from each string of a stretch to the next.
    part = part.withColumns({"top": F.least("gram_at", F.expr(f"(({_GRAMS} * (part + 1) - 1) div parts)")),
                             "low": F.greatest(F.expr("gram_at - count + 1"), F.expr(f"({_GRAMS} * part + parts - 1) div parts"))})
    return part.select("doc_id", (F.col("start") + F.col("gram_at") - F.col("top")).alias("start"),
                       (F.col("top") - F.col("low") + 1).alias("count"),
                       (F.col("open_in") + F.col("part") * shards).cast("int").alias("open_in"))


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Take out every byte covered by a string of ``LENGTH`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in the
    same one; strings do not cross documents and are judged on the input.
    ``documents`` needs ``doc_id`` (integer, unique, not null) and ``text``; null
    counts as empty. Returns ``doc_id``, ``n_bytes``, ``removed`` (byte ranges,
    end exclusive) and ``kept``, the bytes left, which may begin or end inside a
    character.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).filter(
        "doc_id is not null")  # said outright, so that both joins below share one shuffle of the texts
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    filed = rows.mapInArrow(_file(shards), _FILED)
    # Shard -1 needs no meeting: it is spread out by document.
    spread = F.when(F.col("shard") < 0, F.pmod(F.xxhash64("docs"), F.lit(shards)))
    found = stored(filed.withColumn("spread", spread).groupBy("shard", "spread").applyInArrow(
        lambda key, table: _local(table) if key[0].as_py() < 0 else _decide(table), _FOUND), "stretches")

    def by_document(spans: DataFrame, name: str) -> DataFrame:
        return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "open_in")).alias(name))

    unsure = by_document(_in_parts(found.filter("open_in is not null"), shards), "open")
    merged = rows.join(unsure, "doc_id").select("doc_id", "text", "open").mapInArrow(_sorted_runs, _RUNS).groupBy(
        "shard").applyInArrow(lambda table: _merge(table), _FOUND)
    repeated = by_document(found.filter("open_in is null").union(merged), "repeated")
    return rows.join(repeated, "doc_id", "left").select("doc_id", "text", "repeated").mapInArrow(
        _keep, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def _local(table: pa.Table) -> pa.Table:
    doc = _column(table, "docs", np.int64)
    return _found(doc, _column(table, "starts", np.int64), _column(table, "counts", np.int32))
