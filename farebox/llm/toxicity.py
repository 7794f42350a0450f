"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary texts.
A window of text, a single word, speaks for toxicity if it shrinks more with the
toxic dictionary. Insults recur in toxic texts, so their dictionary holds them or
at least the stems that their forms share, while both dictionaries know ordinary
words. A logistic model turns the strongest windows of a document into a
calibrated score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents of each kind that a fit reads at most, and the longest text among them in characters.
TOXIC_SAMPLE, ORDINARY_SAMPLE, LONGEST = 2_000, 4_000, 50_000
TOXIC_BYTES, ORDINARY_BYTES = 50_000, 300_000
# One in so many sample texts of each kind sets the weights; the dictionaries are trained on the others.
CALIBRATION = 3
# Strongest windows of a document that its score looks at.
WINDOWS = 3
_REMEMBERED = 400_000
# Both dictionaries end with this text and every window too: without it a short window would be stored, not compressed.
_TAIL = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _dictionary(texts: Iterable[bytes], size: int) -> bytes:
    """Content of a dictionary trained on 256-byte pieces; too few pieces to train on serve as they are.

    It is made of 16-byte strings whose 6-byte parts recur in many pieces: about a word or a stem each.
    """
    pieces = [text[i:i + 256] for text in texts for i in range(0, len(text), 256)]
    pieces = [piece for piece in pieces if len(piece) >= 8]
    try:
        return zstandard.train_dictionary(size, pieces, k=16, d=6).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-size:]


@dataclass
class ToxicityModel:
    """Both dictionaries and the weights: a constant, one for each of the strongest windows, one for a text's length."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, *[0.0] * (WINDOWS + 1)]))

    def windows(self) -> _Windows:
        return _Windows(self.toxic, self.ordinary)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + evidence @ self.weights[1:], -700, 700)))


class _Windows:
    """Evidence of single words: the share of their bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.by_toxic, self.by_ordinary = map(self._compressor, (toxic, ordinary))
        self.known: dict[bytes, float] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters(
            window_log=19, hash_log=17, chain_log=17, search_log=5, min_match=4, target_length=48,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)

    def of(self, text: str | None) -> list[float]:
        """The strongest windows of a text, strongest first (0 for missing ones), and the logarithm of its length.

        Pieces of toxic words occur in ordinary ones by chance, the more often the longer a text is.
        """
        text = (text or "").encode().lower()
        words = set(text.split())
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for word in words.difference(self.known):
            window = b" " + word + b" " + _TAIL
            saved = len(self.by_ordinary.compress(window)) - len(self.by_toxic.compress(window))
            self.known[word] = max(0.0, saved / (len(word) + 2))
        strongest = nlargest(WINDOWS, map(self.known.__getitem__, words))
        return [*strongest, *[0.0] * (WINDOWS - len(strongest)), math.log1p(len(text))]


def _fit_weights(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a slight pull towards 0."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out).

    Reads at most ``TOXIC_SAMPLE`` toxic and ``ORDINARY_SAMPLE`` ordinary
    documents, picked by a hash of their ids, with their whole texts; texts over
    ``LONGEST`` characters are not learnt from. Without examples of both kinds
    every document scores below one half.
    """
    named = labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    picked = [named.filter(F.col("toxic") == value).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
              for value, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))]
    texts = documents.select("doc_id", "text").filter(F.char_length("text") <= LONGEST)
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), F.col("labelled") == F.col("doc_id")).select(
        "text", "toxic").collect()
    kinds = [sorted({row.text for row in rows if row.toxic == value}, key=lambda text: zlib.crc32(text.encode()))
             for value in (0, 1)]
    if not all(kinds):
        return ToxicityModel(b"", b"")

    # Texts that a dictionary holds would look clearer than new ones do, so others set the weights.
    calibration = [(text, value) for value, texts in enumerate(kinds) for text in texts[::CALIBRATION]]
    ordinary, toxic = ([text.encode().lower() for i, text in enumerate(texts) if i % CALIBRATION or len(texts) == 1]
                       for texts in kinds)
    model = ToxicityModel(_dictionary(toxic, TOXIC_BYTES), _dictionary(ordinary, ORDINARY_BYTES))
    windows = model.windows()
    model.weights = _fit_weights(np.array([windows.of(text) for text, _ in calibration]),
                                 np.array([value for _, value in calibration], float))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` from 0 to 1, higher if toxicity is likelier.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    null, empty or blank text scores as one without any sign of toxicity.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = model.windows()
        for batch in batches:
            evidence = np.array([windows.of(text.as_py()) for text in batch.column(1)]).reshape(-1, WINDOWS + 1)
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(model.score(evidence))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, at = model.windows(), names.index("text")
        for batch in batches:
            evidence = np.array([windows.of(text.as_py()) for text in batch.column(at)]).reshape(-1, WINDOWS + 1)
            yield batch.filter(pa.array(model.score(evidence) < limit))

    return documents.mapInArrow(run, documents.schema)
