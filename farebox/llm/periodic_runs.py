"""Stretches of text that repeat a few words over and over.

A run of period ``q`` agrees with itself shifted by ``q`` words. Seeds are word
grams that occur again ``q`` words later. Periods are taken in ranges that
double; within a range, grams are as long as the least overlap that every run
of such a period has with its shifted self, so that no run goes without a seed.
Each seed is extended along its shift (its diagonal) as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Bytes of collapsed text in one batch of results.
_BATCH_BYTES = 1 << 24


class Repetition(NamedTuple):
    """A run holds at least ``words`` words and ``times`` periods; ``times`` of 3 or more lets every run be found."""

    words: int = 6
    times: int = 4

    def length(self, period: int) -> int:
        return max(self.words, self.times * period)

    def overlap(self, low: int) -> int:
        """What any run of period ``low`` or more at least shares with itself, shifted by its period."""
        turn = self.words // self.times
        return min(self.length(q) - q for q in (max(low, turn), max(low, turn + 1)))


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading words that ``a`` and ``b`` share."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def _seeds(grams: np.ndarray, starts: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lags of grams whose next occurrence is ``low`` to ``2 * low - 1`` words on, and starts of recurring grams.

    A gram as long as the period recurs inside a run only after whole periods,
    so its next occurrence is one period on: pairs of neighbours are enough.
    """
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    first, second = starts[order[same]], starts[order[same + 1]]
    near = (second - first >= low) & (second - first < 2 * low)
    at, lag = first[near], (second - first)[near]
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    # A seed right behind another on its diagonal would only be covered by that one's extension.
    fresh = np.ones(len(at), bool)
    fresh[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1)
    return at[fresh], lag[fresh], np.union1d(first, second)


def periodic_runs(words: np.ndarray, repetition: Repetition = Repetition()) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers as (start, length, smallest period), by start, then period.

    A run cannot be made longer on either side without breaking its period.
    """
    n = len(words)
    runs, covered = [], {}
    hashes, span = mix(words.astype(np.uint64) + _STEP), 1
    starts, low = np.arange(n), 1
    while repetition.length(low) <= n and len(starts) > 1:
        size = repetition.overlap(low)
        while 2 * span <= size:
            hashes, span = mix(hashes[:-span] * _STEP + hashes[span:]), 2 * span
        starts = starts[starts <= n - size]
        grams = mix(hashes[starts] * _STEP + hashes[starts + size - span])
        seeds, lags, starts = _seeds(grams, starts, low)
        for at, lag in zip(seeds.tolist(), lags.tolist(), strict=True):
            if at < covered.get(lag, 0):
                continue
            end = at + _agreement(words[at:], words[at + lag:])
            begin = at - _agreement(words[:at][::-1], words[:at + lag][::-1])
            covered[lag] = end
            if end - begin + lag >= repetition.length(lag):
                runs.append((begin, end - begin + lag, lag))
        low *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _find(repetition: Repetition):
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, found, texts = 0, 0, [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                runs = periodic_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words),
                                                 np.int64, len(words)), repetition)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = compress(words, kept.tolist())
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(words).decode())
                size += len(texts[-1])
                if size > _BATCH_BYTES or i + 1 == len(batch):
                    yield pa.record_batch({"doc_id": batch.column(0)[first:i + 1], "runs": pa.array(found, kinds),
                                           "collapsed": pa.array(texts, pa.string())})
                    first, size, found, texts = i + 1, 0, [], []
    return run


def find_periodic_runs(documents: DataFrame, repetition: Repetition = Repetition()) -> DataFrame:
    """Find runs of repeated words in every text, and write each run's words once.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Words lie between white space (space and 0x09 to 0x0D) and are
    compared as they are. Returns one row per row: ``doc_id``, ``runs``
    (structs ``start``, ``length``, ``period`` in words, by start, then period)
    and ``collapsed``, the words joined by one space without those that a run
    holds after its first period. A null, empty or blank text has no runs and
    collapses to an empty text; an empty table gives an empty result.

    Nothing is shuffled; a task holds one batch of texts at a time.
    """
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        _find(repetition), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
