"""A hashed maximum-entropy language model.

The probability of a word is that of its class in its context times that of the
word in its class and context. Classes come from word endings. Both are a softmax
over hashed features of the words before (the last word, the one before it, and
both together). Inside a class, a word weighs its smoothed frequency over all
training texts times the exponential of its features' weights. These features pair
the context with the word, whose part is hashed to one of ``GROUPS`` values: words
that share it share one factor, so the sum over all words of a class needs one term
for each value. Both are trained by gradient updates in every partition, averaged
over partitions; texts are scored in numpy batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.words import last_bytes, mix, text_slices, word_hashes

CLASSES = 32  # class 0 is the end of a text
GROUPS = 16  # hashed values of a word inside its class
CELLS = CLASSES * GROUPS  # a token's lowest bits: its group, then its class
FEATURES = 1 << 13
SMOOTHING = 0.1
# Text bytes whose words are counted by one task.
SHARD_BYTES = 24_000_000
# Texts of the sample in which common tokens are looked for, and the share of them that a common token occurs in.
COMMON_SAMPLE, COMMON_SHARE = 20_000, 0.01
_STEP, _BATCH, _BLOCKS = 0.5, 4096, 64
_END = np.uint64(1 << 63)
_COUNTS = "shard int, words binary, times binary, docs binary, lengths binary"


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, all tokens, and where each row's begin. The lowest bits hold the class."""
    for part in text_slices(column):
        hashes, starts = word_hashes(part)
        if len(hashes):
            group = mix(last_bytes(part).astype(np.uint64)) % np.uint64(CLASSES - 1) + np.uint64(1)
            hashes = (hashes & ~np.uint64(CLASSES - 1)) | group
        yield part.first, np.insert(hashes, starts[1:], _END), starts + np.arange(len(starts))


def _features(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the place before each token, one row per token; none reaches into the text before.

    The first predict the token's class, the second, which include that class, its group.
    """
    before = np.concatenate([[_END], tokens[:-1]])
    before[starts[:-1]] = _END
    skipped = np.concatenate([[_END], before[:-1]])
    skipped[starts[:-1]] = _END
    keys = (before, skipped * np.uint64(3) + np.uint64(1), mix(before) * np.uint64(5) + skipped)
    hashed, group = [mix(k) for k in keys], tokens & np.uint64(CLASSES - 1)
    # Other bits of the same hashes, scattered by the class.
    inside = [(h >> np.uint64(32)) + group * np.uint64(0x9E3779B1) for h in hashed]
    return tuple(np.stack([h % np.uint64(FEATURES) for h in some], 1).astype(np.uint16) for some in (hashed, inside))


def _wanted(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's class, and its group inside the class."""
    cells = (tokens & np.uint64(CELLS - 1)).astype(np.int64)
    return cells % CLASSES, cells // CLASSES


class Constants(NamedTuple):
    """The softmaxes without context: log shares of the classes, and per class of its groups."""

    classes: np.ndarray
    groups: np.ndarray


def _probabilities(weights: np.ndarray, constant: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features[:, 0]] + weights[features[:, 1]] + weights[features[:, 2]] + constant
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


class Common(NamedTuple):
    """Tokens that very many texts hold, sorted, and how often each occurs in training.

    They go to every task, so that no task has to hold an entry for each text with such a token.
    """

    tokens: np.ndarray
    counts: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its place here, and whether it is common."""
        places = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return places, self.tokens[places] == tokens


def _holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text -> tokens that several texts of a batch hold, and how many do."""
    for batch in batches:
        own = [np.unique(tokens[a:b]) for _, tokens, starts in _tokens(batch.column(0))
               for a, b in zip(starts[:-1], starts[1:], strict=True)]
        tokens, n = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.record_batch({"token": tokens[n > 1].view(np.int64), "n": n[n > 1].astype(np.int64)})


def _count_common(common: np.ndarray):
    """text -> how often each common token occurs, per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = np.zeros(len(common), np.int64), Common(common, common)
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                places, hits = known.find(tokens)
                counts += np.bincount(places[hits], minlength=len(common))
        yield pa.record_batch({"place": np.arange(len(common)), "n": counts})
    return run


def _common_tokens(rows: DataFrame) -> Common:
    """Find the common tokens in a sample, then count them in all training texts. The end of a text is always one."""
    every = F.lit(max(1, rows.count() // COMMON_SAMPLE))
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), every) == 0)
    found = sample.select("text").mapInArrow(_holding, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n")).filter(F.col("n") > COMMON_SHARE * sample.count()).select("token").collect()
    tokens = np.unique(np.append(np.array([r[0] for r in found], np.int64).view(np.uint64), _END))
    counts = np.zeros(len(tokens), np.int64)
    for place, n in rows.filter("teaches").select("text").mapInArrow(
            _count_common(tokens), "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    return Common(tokens, counts)


def _count_words(shards: int, common: Common):
    """doc_id, text, teaches -> the distinct less common tokens of every document with their number, dealt out by token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            # The sign of a document's number says whether its tokens are counted.
            ids = np.where(batch.column(2).to_numpy(zero_copy_only=False), ids, ~ids)
            for first, tokens, starts in _tokens(batch.column(1)):
                doc, rare = np.repeat(np.arange(len(starts) - 1), np.diff(starts)), ~common.find(tokens)[1]
                tokens, doc = tokens[rare], doc[rare]
                if not len(tokens):
                    continue
                shard = (mix(tokens) >> np.uint64(20)) % np.uint64(shards)
                order = np.lexsort((tokens, doc, shard))
                tokens, doc, shard = tokens[order], doc[order], shard[order].astype(np.int64)
                new = np.flatnonzero(np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (doc[1:] != doc[:-1])]))
                times = np.diff(np.append(new, len(tokens))).astype(np.uint32)
                tokens, doc, shard = tokens[new], doc[new], shard[new]
                rows = []
                cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=shards))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    runs = np.flatnonzero(np.diff(doc[a:b], prepend=-1))
                    rows.append((int(shard[a]), tokens[a:b].tobytes(), times[a:b].tobytes(),
                                 ids[first + doc[a:b][runs]].tobytes(),
                                 np.diff(np.append(runs, b - a)).astype(np.uint32).tobytes()))
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      names=["shard", "words", "times", "docs", "lengths"])
    return run


def _weigh_words(table: pa.Table, shards: int) -> pa.Table:
    """For the tokens of one shard: per document the sum of log10(count + smoothing) and the number of known
    tokens, packed by the documents' homes; and in home -1, per group of a class, its tokens and distinct tokens in training."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(v.as_py() for v in table.column(name)), kind)

    times, docs, lengths = column("times", np.uint32), column("docs", np.int64), column("lengths", np.uint32)
    words, at = np.unique(column("words", np.uint64), return_inverse=True)
    teaches = np.repeat(docs >= 0, lengths)
    counts = np.bincount(at[teaches], weights=times[teaches], minlength=len(words))
    starts = np.concatenate([[0], np.cumsum(lengths[:-1], dtype=np.int64)])
    logs = np.add.reduceat(np.log10(counts + SMOOTHING)[at] * times, starts)
    known = np.add.reduceat(np.where(counts[at] > 0, times, 0), starts)
    cell = (words & np.uint64(CELLS - 1)).astype(np.int64)
    docs = np.where(docs >= 0, docs, ~docs)
    rows = [(-1, np.arange(CELLS), np.bincount(cell, weights=counts, minlength=CELLS),
             np.bincount(cell[counts > 0], minlength=CELLS))]
    home = (mix(docs.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.diff(home[order], prepend=-1, append=shards))
    rows += [(home[order[a]], *(v[order[a:b]] for v in (docs, logs, known)))
             for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table([pa.array([int(r[0]) for r in rows], pa.int32()),
                     *(pa.array([r[k].astype(kind).tobytes() for r in rows], pa.binary())
                       for k, kind in ((1, np.int64), (2, np.float64), (3, np.int64)))],
                    names=["home", "docs", "logs", "known"])


def _add_up(table: pa.Table) -> pa.Table:
    """Sums over all shards, for the documents (or groups) of one home."""
    docs, logs, known = (np.frombuffer(b"".join(v.as_py() for v in table.column(n)), kind)
                         for n, kind in (("docs", np.int64), ("logs", np.float64), ("known", np.int64)))
    docs, at = np.unique(docs, return_inverse=True)
    return pa.table({"home": np.full(len(docs), table.column("home")[0].as_py(), np.int32), "doc_id": docs,
                     "logs": np.bincount(at, weights=logs, minlength=len(docs)),
                     "n": np.bincount(at, weights=known, minlength=len(docs)).astype(np.int64)})


def _update(weights: np.ndarray, squares: np.ndarray, seen: np.ndarray, constant: np.ndarray,
            features: np.ndarray, wanted: np.ndarray) -> None:
    """One gradient update of a softmax over some tokens."""
    error = -_probabilities(weights, constant, features)
    error[np.arange(len(features)), wanted] += 1
    used = features.T.ravel()
    order = np.argsort(used, kind="stable")
    first = np.flatnonzero(np.diff(used[order].astype(np.int32), prepend=-1))
    rows = used[order[first]]
    slope = np.add.reduceat(error[order % len(features)], first) / np.float32(len(features))
    squares[rows] += (slope ** 2).mean(axis=1, keepdims=True)
    weights[rows] += _STEP * slope / np.sqrt(squares[rows])
    seen[rows] += np.diff(np.append(first, len(used)))


def _train(constants: Constants):
    """Gradient updates over the texts of a partition; returns its weights in blocks of features, those of the groups last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [(np.zeros((FEATURES, width), np.float32), np.full((FEATURES, 1), 1e-3, np.float32),
                   np.zeros(FEATURES, np.float32)) for width in (CLASSES, GROUPS)]
        for batch in batches:
            for _, tokens, starts in _tokens(batch.column(0)):
                features, (classes, groups) = _features(tokens, starts), _wanted(tokens)
                for i in range(0, len(tokens), _BATCH):
                    part = slice(i, i + _BATCH)
                    _update(*models[0], constants.classes, features[0][part], classes[part])
                    _update(*models[1], constants.groups[classes[part]], features[1][part], groups[part])
        blocks = [(s.tobytes(), w.tobytes()) for weights, _, seen in models
                  for s, w in zip(np.split(seen, _BLOCKS), np.split(weights, _BLOCKS), strict=True)]
        yield pa.record_batch({
            "block": pa.array(range(len(blocks)), pa.int32()),
            "part": pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()),
            "seen": pa.array([s for s, _ in blocks], pa.binary()),
            "weights": pa.array([w for _, w in blocks], pa.binary())})
    return run


def _average(table: pa.Table) -> pa.Table:
    """Mean weights of one block over partitions, each feature weighted by how often a partition saw it."""
    seen, total = 0, 0
    for s, w in zip(table.column("seen"), table.column("weights"), strict=True):
        s = np.frombuffer(s.as_py(), np.float32)
        seen = seen + s
        total = total + s[:, None] * np.frombuffer(w.as_py(), np.float32).reshape(len(s), -1)
    mean = (total / np.maximum(seen, 1)[:, None]).astype(np.float32)
    return pa.table({"block": table.column("block").slice(0, 1), "part": pa.array([0], pa.int32()),
                     "seen": pa.array([seen.tobytes()], pa.binary()), "weights": pa.array([mean.tobytes()], pa.binary())})


def _score(weights: tuple[np.ndarray, np.ndarray], constants: Constants, norms: np.ndarray, common: Common):
    """Tokens of every text, the log10 probability of its classes and groups less the norm of every word's group, and for its
    common tokens the sum of log10(count + smoothing) and the number of known ones."""
    common_logs = np.log10(common.counts + SMOOTHING)

    def logs_of(weights: np.ndarray, constant: np.ndarray, features: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        found = _probabilities(weights, constant, features)[np.arange(len(features)), wanted]
        return np.log10(np.maximum(found, 1e-30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, known, scores, word_logs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
            for _, tokens, starts in _tokens(batch.column(1)):
                features, (classes, groups) = _features(tokens, starts), _wanted(tokens)
                parts = [slice(i, i + _BATCH) for i in range(0, len(tokens), _BATCH)]
                logs = np.concatenate([
                    logs_of(weights[0], constants.classes, features[0][part], classes[part])
                    + logs_of(weights[1], constants.groups[classes[part]], features[1][part], groups[part]) for part in parts])
                scores.append(np.add.reduceat(logs - norms[groups, classes], starts[:-1]))
                counts.append(np.diff(starts))
                places, hits = common.find(tokens)
                word_logs.append(np.add.reduceat(np.where(hits, common_logs[places], 0), starts[:-1]))
                known.append(np.add.reduceat((hits & (common.counts[places] > 0)).astype(np.int64), starts[:-1]))
            yield pa.record_batch({"doc_id": batch.column(0), "n_tokens": np.concatenate(counts),
                                   "class_score": np.concatenate(scores).astype(np.float64),
                                   "common_logs": np.concatenate(word_logs), "common_known": np.concatenate(known)})
    return run


def score_texts(documents: DataFrame, teaches: str) -> DataFrame:
    """Score every whole text with a model learnt from the rows where column ``teaches`` is true.

    ``documents`` needs ``doc_id`` (unique, not negative), ``text`` and that boolean column
    (null: false); rows without ``doc_id`` are left out. A text's tokens are its words in lower case and one
    end; a null or blank text is an end alone. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens met in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word frequencies alone) and ``score``
    (log10 probability by the model). Without training rows every token is unknown.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.coalesce(teaches, F.lit(False)).alias("teaches")).filter("doc_id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    common = _common_tokens(rows)
    weighed = stored(
        rows.mapInArrow(_count_words(shards, common), _COUNTS).groupBy("shard").applyInArrow(
            lambda table: _weigh_words(table, shards), "home int, docs binary, logs binary, known binary")
        .groupBy("home").applyInArrow(lambda table: _add_up(table), "home int, doc_id long, logs double, n long"), "words")
    cells = np.zeros((2, CELLS))
    for cell, tokens, distinct in weighed.filter("home = -1").select("doc_id", "logs", "n").collect():
        cells[:, cell] = tokens, distinct
    of_common = (common.tokens & np.uint64(CELLS - 1)).astype(np.int64)
    np.add.at(cells, (0, of_common), common.counts)
    np.add.at(cells, (1, of_common), common.counts > 0)
    mass = (cells[0] + SMOOTHING * (cells[1] + 1)).reshape(GROUPS, CLASSES)
    share = cells[0].reshape(GROUPS, CLASSES).sum(axis=0) + 1
    constants = Constants(np.log(share / share.sum()).astype(np.float32),
                          np.log(mass / mass.sum(axis=0)).T.astype(np.float32))

    schema = "block int, part int, seen binary, weights binary"
    blocks = rows.filter("teaches").select("text").mapInArrow(_train(constants), schema)
    # Averaged in two steps, so that no task holds the weights of all partitions.
    blocks = blocks.withColumn("some", F.floor(F.col("part") / 256)).groupBy("block", "some").applyInArrow(
        lambda table: _average(table), schema).groupBy("block").applyInArrow(lambda table: _average(table), schema)
    trained = sorted(blocks.select("block", "weights").collect())
    flat = np.frombuffer(b"".join(w for _, w in trained), np.float32) if trained else np.zeros(FEATURES * (CLASSES + GROUPS), np.float32)
    weights = tuple(w.reshape(FEATURES, -1) for w in np.split(flat, [FEATURES * CLASSES]))

    total, distinct = cells.sum(axis=1)
    words = weighed.filter("home >= 0").select("doc_id", "logs", "n")
    scored = rows.select("doc_id", "text").mapInArrow(
        _score(weights, constants, np.log10(mass), common), "doc_id long, n_tokens long, class_score double, common_logs double, common_known long")
    logs = F.coalesce("logs", F.lit(0.0)) + F.col("common_logs")
    return scored.join(words, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.coalesce("n", F.lit(0)) + F.col("common_known")).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(total + SMOOTHING * (distinct + 1))).alias("base_score"),
        (logs + F.col("class_score")).alias("score"))
