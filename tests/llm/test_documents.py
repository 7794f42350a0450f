"""Every document operator on small made-up rows, against plain versions of what it computes."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import repeated_text
from farebox.llm.components import connected_components
from farebox.llm.fingerprints import GRAM, WINDOW, as_text, compare_with_next, fingerprints
from farebox.llm.language_model import score_texts
from farebox.llm.mixing import fit_counts, mix_sources, take_mix
from farebox.llm.near_duplicates import Likeness, drop_near_duplicates, near_duplicate_groups
from farebox.llm.neighbours import nearest_neighbours
from farebox.llm.packing import pack_documents
from farebox.llm.personal_data import find_personal_data, mask_personal_data, personal_spans
from farebox.llm.repeated_text import LENGTH, merge_runs, remove_repeated_text
from farebox.llm.token_counts import count_tokens
from farebox.llm.tokens import id_encoder
from farebox.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Names that operators use inside; a table may have such columns of its own.
CLASHING = ("component", "kept", "digest", "range", "copy", "taken", "toxic", "part", "size", "n_tokens")
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> dict[int, str | None]:
    """Random words; copies, near copies, shared passages, periodic, blank, very long and null texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) for _ in range(n)]

    texts: dict[int, str | None] = {i: " ".join(prose(rng.randint(3, 150))) for i in range(0, 60, 2)}
    base = prose(200)
    for i in range(100, 130):
        near = list(base)
        for _ in range(i - 100):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts[i] = " ".join(near)
    texts |= {200: texts[0], 201: None, 202: "", 203: " \n\t ", 204: "a" * 500, 205: "ab" * 400, 206: "one",
              207: "Two words", 208: "two  WORDS", 209: " ".join(prose(20_000)), 210: "<|endoftext|> it's",
              211: texts[2] + " " + texts[4], 212: "\x00nul 　wide space"}
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], *["x"] * len(CLASHING)) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(documents):
    likeness = Likeness(words=3, percent=85)
    sets = {}
    for i, text in TEXTS.items():
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents, likeness).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) - 5


def test_dropping_near_duplicates_keeps_columns(documents):
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {0, 100, 201, 202} <= ids and not {200, 101} & ids


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (3, "g h i j k l"), (3, "g h i j k l"), (None, "g h i j k l"),
            (5, "m n o p q r"), (4, "m n o p q r"), (6, None), (6, None), (7, ""), (None, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([
        (None, "a b c d e f"), (3, "g h i j k l"), (4, "m n o p q r"), (6, None), (7, ""), (None, None), (None, "")])


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (2, 1)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 160), 100)}


def test_winnowing_keeps_the_rightmost_least_hash(spark, documents):
    grams = {t[k:k + GRAM] for t in ((x or "").encode() for x in TEXTS.values()) for k in range(max(1, len(t) - GRAM + 1))}
    hashes = {bytes(r.g): r.h & 0xFFFFFFFF for r in spark.createDataFrame([(bytearray(g),) for g in grams], "g binary")
              .select("g", F.xxhash64("g").alias("h")).collect()}
    for row in fingerprints(documents.filter("doc_id != 209")).collect():
        data = (TEXTS[row.doc_id] or "").encode()
        all_hashes = [hashes[data[k:k + GRAM]] for k in range(max(1, len(data) - GRAM + 1))] if data else []
        kept = {max((-all_hashes[k], k) for k in range(s, min(s + WINDOW, len(all_hashes))))
                for s in range(max(1, len(all_hashes) - WINDOW + 1))} if data else set()
        assert [((m >> 32) & 0xFFFFFFFF, m & 0xFFFFFFFF) for m in row.marks] == [
            (-h, k) for h, k in sorted(kept, key=lambda x: x[1])]


def test_edited_texts_stay_nearer_than_other_texts(documents):
    rows = {r.doc_id: r for r in compare_with_next(documents).collect()}
    assert rows.keys() == TEXTS.keys()
    falling = sorted(TEXTS, reverse=True)
    for doc, after in zip(falling, falling[1:] + falling[:1], strict=True):
        text, n = TEXTS[doc] or "", len(TEXTS[doc] or "")
        edited = text[:n - n // 3] + (TEXTS[after] or "")[:n // 3]
        assert (rows[doc].n_chars, rows[doc].edited_fingerprint == rows[doc].fingerprint) == (n, edited == text) or n > 500
    assert rows[0].fingerprint == rows[200].fingerprint
    assert rows[209].near_edited > 0.4 > 0.1 > rows[209].near_next


def test_an_edited_text_has_the_fingerprint_of_a_document_with_that_text(spark):
    rng = random.Random(6)
    texts = [rng.choice([None, "", "é", "".join(rng.choices("abcé ", k=rng.randint(1, 140)))]) for _ in range(240)]
    edited = [(text or "")[:len(text or "") - len(text or "") // 3] + (after or "")[:len(text or "") // 3]
              for text, after in zip(texts, texts[-1:] + texts[:-1], strict=True)]
    documents, changed = (spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string") for rows in (texts, edited))
    plain = [{r.doc_id: [r.print[i:i + 8] for i in range(0, len(r.print), 8)] for r in fingerprints(rows).select(
        "doc_id", as_text(F.col("marks")).alias("print")).collect()} for rows in (documents, changed)]

    def alike(a: list[str], b: list[str]) -> float:
        return len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1.0

    for row in compare_with_next(documents).collect():
        own, new, after = plain[0][row.doc_id], plain[1][row.doc_id], plain[0][(row.doc_id - 1) % len(texts)]
        assert (row.fingerprint, row.edited_fingerprint) == ("".join(own), "".join(new))
        assert (row.near_edited, row.near_next) == pytest.approx((alike(own, new), alike(own, after)))


def test_packed_pieces_hold_every_token_once(documents):
    pieces = pack_documents(documents, tokenizer("byte_bpe_50k.json"), size=256, windows=8).collect()
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        by_doc[p.doc_id][p.start] = np.frombuffer(p.tokens, "<u4").tolist()
        by_sequence[p.sequence_id][p.offset] = p.length
        assert p.length == len(p.tokens) // 4
    for i, text in TEXTS.items():
        assert sum((by_doc[i][s] for s in sorted(by_doc[i])), []) == plain.encode(text or "", add_special_tokens=False).ids + [1]
    lengths = []
    for places in by_sequence.values():
        at = 0
        for offset in sorted(places):
            assert offset == at
            at += places[offset]
        lengths.append(at)
    assert max(lengths) <= 256 and sum(256 - n for n in lengths) < 0.05 * sum(lengths)


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_has_the_ids_of_the_library(space):
    text = f"it's{space * 1_100_000}over <|endoftext|>"
    path = tokenizer("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert id_encoder(path)(text).tolist() == expected


def test_repeated_text_matches_a_set_of_strings(documents):
    seen, expected = set(), {}
    for i in sorted(TEXTS):
        data = (TEXTS[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for q in range(len(data) - LENGTH + 1):
            string = data[q:q + LENGTH]
            gone[q:q + LENGTH] |= string in seen
            seen.add(string)
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    rows = remove_repeated_text(documents).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert sum(s.end - s.start for r in rows for s in r.removed) == sum(r.n_bytes - len(r.kept) for r in rows) > 5000


def test_suffixes_of_a_common_gram_are_merged_in_parts(spark, documents, monkeypatch):
    whole = {r.doc_id: bytes(r.kept) for r in remove_repeated_text(documents).collect()}
    monkeypatch.setattr(repeated_text, "MERGED", 100)
    merged = spark.sparkContext.accumulator(0)
    merge = repeated_text._merge

    def counted(table):
        merged.add(1)
        return merge(table)

    monkeypatch.setattr(repeated_text, "_merge", counted)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_text(documents).collect()} == whole
    assert merged.value > 10  # all texts fit one shard, which was merged as a whole before


@pytest.mark.parametrize("runs", [1, 2, 5])
def test_loser_tree_merges_front_coded_runs(runs):
    rng = random.Random(runs)
    strings = [sorted(bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(rng.randint(0, 40))) for _ in range(runs)]

    def share(a: bytes, b: bytes) -> int:
        return next((k for k in range(6) if a[k] != b[k]), 6)

    shared = [bytes([0, *(share(a, b) for a, b in zip(run, run[1:], strict=False))][:len(run)]) for run in strings]
    merged, at, last = [], [0] * runs, None
    for run, n in merge_runs([b"".join(s) for s in strings], [list(range(0, 6 * len(s), 6)) for s in strings], shared, 6):
        merged.append(strings[run][at[run]])
        at[run] += 1
        assert last is None or share(last, merged[-1]) == n
        last = merged[-1]
    assert merged == sorted(sum(strings, []))


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[500:560] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None, 1.0]), (9004, [float("inf")])]
    found = defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 50):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        assert len(found[q]) == 10
        hits += len(set(best) & set(found[q]))
    assert len(found) == 60 and hits >= 0.9 * 600


@pytest.mark.parametrize("lengths", ["one far longer", "spread widely"])
def test_neighbours_are_found_among_vectors_of_any_length(spark, lengths):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 2000)] + 0.8 * rng.normal(size=(2000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "one far longer":
        vectors[7] *= 5
    else:
        vectors *= rng.lognormal(0, 0.5, (2000, 1))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=20).collect()}
    products = vectors[::20] @ vectors.T
    products[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    hits = sum((20 * q, int(i)) in found for q, row in enumerate(products) for i in np.argsort(-row)[:20])
    assert hits >= 0.97 * 2000


def test_few_vectors_are_all_found(spark):
    frame = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, F.col("vec_id") == 0, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [1, 2, 3, 4]  # all inner products are 1


def test_toxic_words_may_share_only_their_beginning(spark):
    """Made-up words: toxic texts hold forms of two stems, each form so rare that it tells nothing by itself."""
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    rows, labels = [], []
    for i in range(1500):
        text, toxic = rng.choices(words, k=rng.randint(20, 120)), i % 4 == 0
        for _ in range(3 * toxic):
            ending = "".join(rng.choice("abcdeilnorst") for _ in range(3))
            text.insert(rng.randrange(len(text)), rng.choice(("vrukka", "zhogmi")) + ending)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame(labels[:1000], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[1000:]) >= 475


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(9)  # made-up words, some of which stand for insults
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]
    insults = ["gzwukk", "fobbledak", "kwyjibo", "hrungpf"]
    rows, labels = [(-1, None), (-2, "")], []
    for i in range(600):
        toxic = i % 5 == 0
        text = [rng.choice(plain) for _ in range(60)]
        for _ in range(3 * toxic):
            text[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[400:]) >= 190
    assert scores[-1] == scores[-2] < 0.5
    assert drop_toxic(documents, model).count() == sum(s < 0.5 for s in scores.values())


def test_personal_data_follows_the_patterns(documents):
    # Invented addresses and numbers; the card numbers only satisfy the check digit.
    texts = ["a@b@c.com x.y@d.e-f.org.", "1.2.3.4.5 999.1.1.1 10.0.0.255", "4111 1111 1111 1111-2, 4111-1111-1111-1111",
             "+49 (30) 1234-5678 +1 + 12 +123456789012345678", "@@ . 1 12 é@é.é", "token = \"abc123def456\" https://x.org/a."]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for text in texts:
        spans = personal_spans(text)
        for kind, pattern in patterns.items():
            digits = [re.sub("[^0-9]", "", m[0]) for m in re.finditer(pattern, text)]
            valid = [kind == "email" or (kind == "phone" and 9 <= len(d) <= 15)
                     or (kind == "ip" and all(int(p) < 256 for p in m[0].split(".")))
                     for m, d in zip(re.finditer(pattern, text), digits, strict=True)]
            assert [s[1:] for s in spans if s[0] == kind] == [
                m.span() for m, ok in zip(re.finditer(pattern, text), valid, strict=True) if ok]
    assert [text[s:e] for text in texts for kind, s, e in personal_spans(text) if kind == "card"] == ["4111-1111-1111-1111"]
    assert find_personal_data(documents).count() == mask_personal_data(documents).count() == len(TEXTS)


@pytest.mark.parametrize(("text", "found"), [
    # Made-up credentials, and numbers that only satisfy their check digits.
    ("IBAN: DE89 3704 0044 0532 0130 00 is mine", ["DE89 3704 0044 0532 0130 00"]),
    ("account no. AT61 1904 3002 3457 3201 from now on", ["AT61 1904 3002 3457 3201"]),
    ("iban NO9386011117947.", ["NO9386011117947"]),
    ("IBAN: DE88 3704 0044 0532 0130 00", []),
    ("SSN 123 45 6789", ["123 45 6789"]),
    ("password: correct-horse7, then", ["correct-horse7"]),
    ('{"password":"two words","api_key": "k"}', ["two words", "k"]),
    ("AWS_SECRET_ACCESS_KEY=ab/cd+e passwd = p@ss!", ["ab/cd+e", "p@ss!"]),
    ("the secretary: a password is needed, tokens: two, token abc123def456", ["abc123def456"]),
    ("password:" + " " * 100_000, []),
])
def test_account_numbers_and_credentials_are_found_whole(text, found):
    assert [text[start:end] for kind, start, end in personal_spans(text) if kind == "account"] == found


def test_base_scores_are_smoothed_frequencies(documents):
    marked = documents.withColumn("teaches", F.col("doc_id") % 3 != 0)
    rows = {r.doc_id: r for r in score_texts(marked, "teaches").collect()}
    tokens = {i: [*words_of(t), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, t in tokens.items() if i % 3 for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0


def test_context_improves_the_language_model(spark):
    # Two made-up languages with their own word endings, never mixed in a text.
    rng = random.Random(2)
    stems = ["".join(rng.choice("bcdfg") for _ in range(3)) for _ in range(50)]
    rows = [(i, " ".join(rng.choice(stems) + ("aaa" if i % 2 else "ooo") for _ in range(80)), i % 10 != 0) for i in range(400)]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string, t boolean"), "t").filter(
        "doc_id % 10 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1] + 0.1 * 40 * 80


def test_context_tells_words_of_one_class_apart(spark):
    # Made-up words with one ending, each of which is always followed by the same other one.
    words, rng = [f"w{i}aaaa" for i in range(40)], random.Random(3)
    rows = [(i, " ".join(words[(start + 7 * k) % 40] for k in range(80)), i % 10 != 0)
            for i, start in enumerate(rng.randrange(40) for _ in range(400))]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string, t boolean"), "t").filter(
        "doc_id % 10 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1] + 0.4 * 40 * 80


def test_mix_reaches_its_targets(documents):
    rows = mix_sources(documents).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(words_of(t)) for i, t in TEXTS.items()}
    taken, target = Counter(), {}
    for r in rows:
        source = [None, "a", "b", "c"][r.doc_id % 4]
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size) and r.target <= 3 * r.source_size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    # One document of source "a" is longer than the source's whole target, so that one may stay below.
    assert all(abs(taken[s] - target[s]) <= 20 for s in target if s != "a") and taken["a"] <= target["a"]
    assert sorted(rows) == sorted(mix_sources(documents.repartition(2)).collect())
    copies = Counter(r.doc_id for r in take_mix(documents).collect())
    assert copies == Counter({r.doc_id: r.taken // r.size for r in rows if r.taken})


def test_rows_with_null_or_repeated_ids_are_taken_once_each(spark):
    rows = [(1, "a b", "s")] * 3 + [(None, "c d e", "s"), (None, "f", "s"), (2, "g h", "s")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(map(tuple, take_mix(frame, weights=(1,)).collect())) == Counter(rows)


def test_counts_fit_a_budget_exactly():
    lengths, counts = np.array([0, 7, 50, 901]), np.array([5, 100, 100, 100])
    for budget in (0, 6, 7, 5000, 70_003, int(lengths @ counts)):
        taken = fit_counts(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and 0 <= budget - lengths @ taken < 7


def test_token_counts_come_from_the_cache_the_second_time(spark, documents, tmp_path):
    path, cache = tokenizer("word_bpe_49k.json"), f"{tmp_path}/cache"
    plain = Tokenizer.from_file(path)
    expected = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS.items()}
    for _ in range(2):
        rows = count_tokens(documents, path, cache, by_word=True).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == expected
        stored = spark.read.parquet(cache).count()
        assert stored == len({b" ".join((t or "").encode().split()) for t in TEXTS.values()})


def test_empty_tables_give_empty_results(spark, nothing, tmp_path):
    word, byte = tokenizer("word_bpe_49k.json"), tokenizer("byte_bpe_50k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    model = fit_toxicity(nothing, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (near_duplicate_groups(nothing), compare_with_next(nothing), pack_documents(nothing, byte),
                   remove_repeated_text(nothing), nearest_neighbours(vectors, F.lit(True)), score_toxicity(nothing, model),
                   find_personal_data(nothing), score_texts(nothing.withColumn("t", F.lit(True)), "t"),
                   mix_sources(nothing), take_mix(nothing), count_tokens(nothing, word, f"{tmp_path}/none", by_word=True)):
        assert result.count() == 0


def test_crc_of_held_out_rows_is_that_of_the_id_as_text(spark):
    found = spark.range(50).select("id", F.crc32(F.col("id").cast("string").cast("binary")).alias("c")).collect()
    assert all(r.c == zlib.crc32(str(r.id).encode()) for r in found)
