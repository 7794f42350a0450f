"""Ranked search for the words of given items in all documents.

A word's impact in a document depends on how often it occurs there and on the
document's length. All impacts of a document fold into a sketch of fixed width:
words are hashed to its cells, and each cell holds the largest impact that fell
there. Looking up an item's words in the sketch can only give too much, so the
sum bounds the document's score from above. Documents are scored exactly by
falling bound until no bound left reaches the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.words import Slice, text_slices, word_hashes

CELL_BITS = 12
# Items that are looked up together; more items take more passes over the documents.
ITEMS_AT_ONCE = 1000
# Documents whose sketches are held at once, documents an item scores before its limit is raised, rows a scoring step expands.
_SKETCHES, _STEP, _EXPANDED = 1024, 16, 1 << 20
# Sums of many single-precision products may fall short of the true bound by far less than this.
_ROUNDING = 1.001
# Parts in which a document set's best are merged first.
_PARTS = 64

_LETTERS = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _LETTERS[_first:_last + 1] = np.arange(_first, _last + 1)


class Lookup(NamedTuple):
    """Items to look up: known words by hash with their weights, and for each item the places of its words there."""

    item_ids: list[int | None]
    words: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    documents: int
    length: int

    def by_cell(self) -> np.ndarray:
        """Weight of every sketch cell for every item."""
        table = np.zeros((1 << CELL_BITS, len(self.item_ids)), np.float32)
        owner = np.repeat(np.arange(len(self.item_ids)), np.diff(self.starts))
        np.add.at(table, (_cells(self.words[self.places]), owner), self.weights[self.places])
        return table


def _cells(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _term_slices(column: pa.Array) -> Iterator[tuple[Slice, np.ndarray, np.ndarray]]:
    """Slices of a text column with the hashes of their terms and where each row's begin."""
    for part in text_slices(column):
        yield part, *word_hashes(Slice(part.first, _LETTERS[part.data], part.offsets))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [np.unique(hashes[a:b]).view(np.int64) for _, hashes, rows in _term_slices(batch.column(1))
                 for a, b in zip(rows[:-1], rows[1:], strict=True)]
        yield pa.record_batch({"item_id": batch.column(0), "terms": pa.array(terms, pa.list_(pa.int64()))})


def _distinct_terms(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of every distinct term of every row, by row and hash."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))) if len(order) else order
    return owner[new], hashes[new], np.diff(np.append(new, len(order)))


def _find(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value of ``wanted`` its place in the sorted ``words``, and whether it is there."""
    places = np.minimum(np.searchsorted(words, wanted), max(len(words) - 1, 0))
    return places, words[places] == wanted if len(words) else np.zeros(len(wanted), bool)


def _count(words: np.ndarray):
    """Per task: how many documents hold each of ``words``; under no word, documents with terms and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(len(words), np.int64), 0, 0
        for batch in batches:
            for _, hashes, rows in _term_slices(batch.column(0)):
                documents += int(np.count_nonzero(np.diff(rows)))
                terms += len(hashes)
                places, known = _find(words, hashes)
                owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[known]
                pairs = np.unique(owner * max(len(words), 1) + places[known])
                holding += np.bincount(pairs % max(len(words), 1), minlength=len(words))[:len(words)]
        held = np.flatnonzero(holding)
        yield pa.record_batch({"word": pa.array([*held.tolist(), None], pa.int64()),
                               "documents": pa.array([*holding[held].tolist(), documents], pa.int64()),
                               "terms": pa.array([*[0] * len(held), terms], pa.int64())})
    return run


class _Best:
    """The best documents found so far for every item: highest score first, then smallest id."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.limit = np.ones(items, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        good = score >= self.limit[item]
        if not good.any():
            return
        item, score, doc = (np.append(old, new[good]) for old, new in (
            (self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.most]
        self.item, self.score, self.doc = item[rank < self.most], score[order], doc[order]
        last = np.flatnonzero(rank == self.most - 1)
        self.limit[item[last]] = self.score[np.searchsorted(self.item, item[last], side="right") - 1]


def _scores(lookup: Lookup, item: np.ndarray, row: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Exact scores of pairs of an item and a row; ``keys`` are row and word of each impact, as one number."""
    scores = np.zeros(len(item), np.int64)
    sizes = np.diff(lookup.starts)[item]
    cuts = np.append(np.unique(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), _EXPANDED))), len(item))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        pair = np.repeat(np.arange(a, b), sizes[a:b])
        inside = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b], sizes[a:b])
        word = lookup.places[lookup.starts[item[pair]] + inside]
        places, known = _find(keys, row[pair] * len(lookup.words) + word)
        np.add.at(scores, pair[known], lookup.weights[word[known]] * impacts[places[known]])
    return scores


def _rank(lookup: Lookup, most: int):
    """Per task: the best documents of every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_cell, best = lookup.by_cell(), _Best(len(lookup.item_ids), most)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part, hashes, rows in _term_slices(batch.column(1)):
                owner, words, times = _distinct_terms(hashes, rows)
                spread = 50 + 50 * np.diff(rows) * lookup.documents // lookup.length
                impacts = 1_000_000_000 * times // (1000 * times + 20 * spread[owner])
                for first in range(0, len(rows) - 1, _SKETCHES):
                    a, b = np.searchsorted(owner, (first, first + _SKETCHES))
                    if a < b:
                        _rank_rows(lookup, by_cell, best, ids[part.first + first:part.first + len(rows) - 1],
                                   owner[a:b] - first, words[a:b], impacts[a:b])
        yield pa.record_batch({"item_id": pa.array([lookup.item_ids[i] for i in best.item], pa.int64()),
                               "doc_id": best.doc, "score": best.score})
    return run


def _rank_rows(lookup: Lookup, by_cell: np.ndarray, best: _Best, ids: np.ndarray, owner: np.ndarray, words: np.ndarray,
               impacts: np.ndarray) -> None:
    cells = (owner << CELL_BITS) + _cells(words)
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    sketches = np.zeros((int(owner[-1]) + 1, 1 << CELL_BITS), np.float32)
    sketches.ravel()[cells[starts]] = np.maximum.reduceat(impacts, starts)
    bounds = (sketches @ by_cell).T * _ROUNDING

    places, known = _find(lookup.words, words)
    keys, impacts = owner[known] * len(lookup.words) + places[known], impacts[known]
    order = np.argsort(-bounds, axis=1)
    items = np.arange(len(bounds))
    for at in range(0, order.shape[1], _STEP):
        rows = order[items, at:at + _STEP]
        open_ = bounds[items[:, None], rows] >= best.limit[items, None]
        if not open_.any():
            return
        item, row = np.repeat(items, open_.sum(axis=1)), rows[open_]
        best.add(item, _scores(lookup, item, row, keys, impacts), ids[row])
        items = items[open_[:, -1]]


def _lookup(items: list, documents: DataFrame) -> Lookup:
    """Weigh the items' words by how few documents hold them. One pass over the documents."""
    terms = [np.array(row.terms, np.int64).view(np.uint64) for row in items]
    words = np.unique(np.concatenate(terms))
    counted = documents.select("text").mapInArrow(_count(words), "word long, documents long, terms long").groupBy("word").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    total = next((row for row in counted if row.word is None), None)
    n, length = (total.documents, total.terms) if total else (0, 0)
    weights = np.zeros(len(words), np.int64)
    for row in counted:
        if row.word is not None:
            weights[row.word] = math.floor(1000 * math.log((2 * n + 2) / (2 * row.documents + 1)))
    return Lookup([row.item_id for row in items], words, weights, np.searchsorted(words, np.concatenate(terms)),
                  np.cumsum([0, *map(len, terms)]), n, max(length, 1))


def _first(found: DataFrame, most: int, *keys) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def search(documents: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``documents`` needs ``doc_id`` (integer; rows without it are left out) and
    ``text``, ``items`` needs ``item_id`` (integer) and ``text``; other columns
    are ignored. Terms are runs of ASCII letters, digits and all characters
    beyond ASCII; A to Z count as a to z. A term weighs the more, the fewer
    documents hold it, and counts by its share of a document: further
    occurrences add less and less, and less in long documents. Scores are whole
    numbers; documents that share no weighty term with an item are not listed,
    equal scores go by ``doc_id``. Rows that repeat an ``item_id`` are one item
    with the terms of all; items without terms, like null or empty texts, have
    no result.

    Items are taken ``ITEMS_AT_ONCE`` at a time, each time with two passes over
    the documents. A task returns only its best documents, which are merged in
    two steps; texts are never shuffled.
    """
    documents = documents.selectExpr("cast(doc_id as long) as doc_id", "text").filter("doc_id is not null")
    wanted = stored(items.selectExpr("cast(item_id as long) as item_id", "text").mapInArrow(
        _item_terms, "item_id long, terms array<long>").groupBy("item_id").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).filter("size(terms) > 0"), "item-terms")
    groups = math.ceil(wanted.count() / ITEMS_AT_ONCE)
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        chosen = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if chosen:
            found = found.union(documents.mapInArrow(_rank(_lookup(chosen, documents), most),
                                                     "item_id long, doc_id long, score long"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))
    return _first(_first(found, most, "item_id", part), most, "item_id").select("item_id", "rank", "doc_id", "score")
