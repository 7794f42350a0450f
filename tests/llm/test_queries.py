"""The document jobs and the corpus pipeline over whole tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm import queries


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, folder: str) -> dict[int, str]:
    rows = queries.table(spark, folder, "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def encoder(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    return tokenizer


def test_packed_pieces_carry_the_checksum_of_their_ids(spark, sf0001):
    tokenizer, found = encoder("byte_bpe_50k.json"), defaultdict(list)
    for piece in queries.packed_pieces(spark, sf0001).collect():
        found[piece.doc_id].append(piece)
    for doc_id, text in texts_of(spark, sf0001).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        pieces = sorted(found[doc_id], key=lambda p: p.start)
        assert [p.start for p in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) == len(ids) and {p.doc_tokens for p in pieces} == {len(ids)}
        for p in pieces:
            part = ids[p.start:p.start + p.length]
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part)) and 0 <= p.offset <= 2048 - p.length


def test_repeated_text_leaves_what_a_plain_search_leaves(spark, folder):
    rows = {r.doc_id: r for r in queries.repeated_text(spark, folder).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted(texts_of(spark, folder).items()):
        data, end, spans = text.encode(), 0, []
        for start in range(len(data) - 99):
            part = hashlib.blake2b(data[start:start + 100], digest_size=12).digest()
            if part in seen:
                if spans and start <= end:
                    spans[-1][1] = start + 100
                else:
                    spans.append([start, start + 100])
                end = start + 100
            seen.add(part)
        kept, at = b"", 0
        for start, stop in spans:
            kept, at = kept + data[at:start], stop
        kept += data[at:]
        assert tuple(rows[doc_id]) == (doc_id, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_digest_lists_the_base_spans(spark, folder):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    checks = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
              "card": lambda t: 12 <= len(re.sub(r"\D", "", t)) <= 19 and _passes_luhn(re.sub(r"\D", "", t)),
              "phone": lambda t: 9 <= len(re.sub(r"\D", "", t)) <= 15}
    texts = texts_of(spark, folder)
    for row in queries.personal_data(spark, folder).collect():
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern) in enumerate(patterns.items())
                 for m in re.finditer(pattern, texts[row.doc_id]) if checks[kind](m.group())]
        listed = ",".join(span for *_, span in sorted(found))
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(f[1] == i for f in found) for i in range(4))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert {span for *_, span in found} <= set(row.spans.split(","))


def test_token_counts_are_the_librarys(spark, folder):
    tokenizer, texts = encoder("word_bpe_49k.json"), texts_of(spark, folder)
    for row in queries.token_counts(spark, folder).collect():
        n = len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 2048)


def test_toxicity_keeps_a_fifth_for_itself(spark, sf0001):
    rows = queries.toxicity_scores(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == texts_of(spark, sf0001).keys()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def _write(spark, path, documents, labels) -> str:
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    spark.createDataFrame(documents, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_runs_on_odd_rows(spark, tmp_path):
    """Made-up documents: ids and texts that are null, repeated and empty rows, copies, and toxic texts."""
    def text(i: int) -> str:
        return " ".join(f"word{(i * 31 + k * k) % 997}" for k in range(60))

    documents = [(i, text(i) + (" vile insult" * 3 if i % 5 == 0 else ""), "en", "ab"[i % 2], 1, "x") for i in range(200)]
    documents += [(500, text(3), None, None, None, None), (None, text(7), None, "a", None, None), (None, None, None, None, None, None),
                  (501, None, "en", "a", 0, None), (502, "", "en", "b", 0, None), (503, text(501), "en", None, 5, None)] + [
                  (504, text(777), "en", "a", 5, None)] * 3
    folder = _write(spark, tmp_path, documents, [(i, 1, int(i % 5 == 0)) for i in range(150)] + [(None, None, None)])
    pieces = corpus_pipeline.run(spark, folder)
    found = {r[0] for r in pieces.select("doc_id").distinct().collect()}
    assert 504 in found and 503 in found and 500 not in found
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
    assert len([i for i in range(200) if i % 5 == 0 and i in found]) <= 4


def test_pipeline_of_empty_tables_is_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], [])).count() == 0
