"""Packing documents into training sequences of fixed length.

Bounded-space online packing: every partition keeps a fixed number of open
windows, puts a piece where it fits best, and closes the fullest window when
the piece fits nowhere. The windows still open at the end are merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tokens import id_encoder

OPEN_WINDOWS = 64
# Rows are handed over whenever so many tokens have been placed.
_FLUSH_TOKENS = 1 << 20
PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, `offset` long")


class _Packer:
    """The open windows of one partition. A piece is (doc_id, start, ids, ids of its document)."""

    def __init__(self, size: int, windows: int, first_id: int):
        self.size, self.windows, self.next_id = size, windows, first_id
        self.open: list[tuple[int, int, list]] = []  # (free tokens, age, pieces), least free first
        self.age = 0
        self.rows: list[tuple] = []
        self.waiting = 0

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1
        self.waiting += offset

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[start:start + self.size], len(ids))])
        if whole == len(ids):
            return
        piece = (doc_id, whole, ids[whole:], len(ids))
        need = len(ids) - whole
        at = bisect_left(self.open, (need,))
        if at < len(self.open):
            free, age, pieces = self.open.pop(at)
            pieces.append(piece)
        else:
            if len(self.open) == self.windows:
                self._close(self.open.pop(0)[2])
            self.age += 1
            free, age, pieces = self.size, self.age, [piece]
        if free == need:
            self._close(pieces)
        else:
            insort(self.open, (free - need, age, pieces))

    def merge(self) -> None:
        """Refill the open windows, fullest first, cutting pieces where a window ends; one may stay short."""
        room, pieces = self.size, []
        for _, _, held in self.open:
            for doc_id, start, ids, total in held:
                while len(ids):
                    pieces.append((doc_id, start, ids[:room], total))
                    start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                    if not room:
                        self._close(pieces)
                        room, pieces = self.size, []
        if pieces:
            self._close(pieces)
        self.open = []

    def take(self) -> pa.RecordBatch:
        names = ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        self.rows, self.waiting = [], 0
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=list(names))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1,
                   windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack every document's token ids, closed by ``end_id``, into sequences of at most ``size`` ids.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    null or empty text is a document of ``end_id`` alone; repeated rows are
    packed as often as they occur; an empty table gives no sequence. Returns a
    row per piece: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``tokens`` (the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Nothing is shuffled: a partition holds at most ``windows`` unfinished
    sequences and leaves at most one short sequence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer)
        packer = _Packer(size, windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                packer.add(doc_id.as_py(), ids)
                if packer.waiting >= _FLUSH_TOKENS:
                    yield packer.take()
        packer.merge()
        yield packer.take()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
