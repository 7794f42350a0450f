"""Token counts through a cache of digests.

A count depends only on a text's content and on the tokenizer, so it is stored
under the digest of both. Only contents that the cache lacks are encoded, each
once however often it is repeated, and their counts join the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.tokens import token_counter

CACHE = "version binary, digest binary, n_tokens long"
_ROWS = 256


def tokenizer_version(path: str) -> bytes:
    """Digest of a tokenizer file: another vocabulary never meets this one's counts."""
    return hashlib.blake2b(Path(path).read_bytes(), digest_size=16).digest()


def _read_cache(documents: DataFrame, path: str) -> DataFrame:
    spark = documents.sparkSession
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, by_word: bool = False) -> DataFrame:
    """Count every document's tokens, without begin, end or other added tokens.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored, and rows without ``doc_id`` are left out. A null text counts as
    empty, and an empty text has no token.
    ``cache`` is a folder on shared storage; it is made at the first use, and
    misses are appended to it. ``by_word`` holds for tokenizers that never join
    or count white space; texts that differ only in it then share a digest.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    """
    version = tokenizer_version(tokenizer)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                content = (text.as_py() or "").encode()
                sizes.append(len(content))
                normal = b" ".join(content.split()) if by_word else content
                found.append(hashlib.blake2b(normal, digest_size=16).digest())
            yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                                   "digest": pa.array(found, pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer, by_word)
        for batch in batches:
            for i in range(0, len(batch), _ROWS):
                part = batch.slice(i, _ROWS)
                counts = count([text or "" for text in part.column(1).to_pylist()])
                yield pa.record_batch({"version": pa.array([version] * len(part), pa.binary()),
                                       "digest": part.column(0), "n_tokens": pa.array(counts, pa.int64())})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    known = stored(rows.mapInArrow(digests, "doc_id long, n_bytes long, digest binary"), "digests")
    held = _read_cache(documents, cache).filter(F.col("version") == F.lit(version))
    misses = (known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .join(held.select("digest"), "digest", "left_anti"))
    rows.join(misses, "doc_id").select("digest", "text").mapInArrow(encode, CACHE).write.mode("append").parquet(cache)

    # Two runs may have stored the same content at the same time; both rows hold the same count.
    counts = (_read_cache(documents, cache).filter(F.col("version") == F.lit(version))
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return known.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
