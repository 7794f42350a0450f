"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from farebox.llm import similarity_join
from farebox.llm.similarity_join import Overlap, join_alike


def made_up_texts(rng: random.Random) -> dict[int, str | None]:
    """Families of texts with few to many changed words, around the limit; texts that share passages; odd texts."""
    words = [f"w{i}" for i in range(60)]
    notice = " ".join(rng.choices(words, k=40))
    texts: list[str | None] = []
    for size in (4, 5, 6, 7, 8, 9, 10, 15, 23, 24, 25, 40, 47, 49, 80, 200, 210, 400):
        base = rng.choices(words, k=size)
        for _ in range(14):
            near = list(base)
            for _ in range(rng.randint(0, 1 + size // 40)):
                at = rng.randrange(len(near))
                near[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 2))
            texts.append(" ".join(near))
    texts += [f"{notice} {' '.join(rng.choices(words, k=rng.randint(0, 30)))}" for _ in range(60)]
    texts += [None, "", " \n", "One", "one", "one two", "ONE  two", "a " * 9000, "a " * 3, texts[0], texts[-1]]
    ids = rng.sample(range(5000), len(texts))
    return dict(zip(ids, texts, strict=True))


def plain(texts: dict[int, str | None], overlap: Overlap) -> set[tuple[int, int, int]]:
    def shingles(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + overlap.words]) for i in range(max(1, len(words) - overlap.words + 1))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= overlap.percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {(i, len(own), root(i)) for i, own in sets.items()}


@pytest.mark.parametrize(("seed", "overlap", "rare", "block"), [
    (1, Overlap(4, 85), 4, 4000), (2, Overlap(4, 85), 1, 10), (3, Overlap(), 2, 4000), (4, Overlap(2, 60), 3, 50)])
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, overlap, rare, block):
    monkeypatch.setattr(similarity_join, "RARE", rare)
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block)
    monkeypatch.setattr(similarity_join, "BLOCK_MEMBERS", 100 * block)
    texts = made_up_texts(random.Random(seed))
    rows = [(i, text, "mine", 1) for i, text in texts.items()] + [(None, "w1 w2", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string, cluster int")
    assert sorted(map(tuple, join_alike(documents, overlap).collect())) == sorted(plain(texts, overlap))


def test_alike_sets_share_a_key_in_their_beginnings():
    rng = np.random.default_rng(4)
    levels = np.zeros(1 << similarity_join.CELL_BITS, np.uint8)
    levels[rng.integers(0, len(levels), len(levels) // 2)] = 3
    overlap = Overlap(4, 85)
    for _ in range(3000):
        size = int(rng.integers(2, 400))
        a = rng.integers(0, 2**64, size, dtype=np.uint64)
        b = np.append(a[int(rng.integers(0, 1 + size // 9)):], rng.integers(0, 2**64, int(rng.integers(0, 1 + size // 9)), dtype=np.uint64))
        a, b = np.unique(a), np.unique(b)
        common = len(np.intersect1d(a, b))
        if a.tobytes() == b.tobytes() or 100 * common < 85 * (len(a) + len(b) - common):
            continue
        both = np.intersect1d(*(similarity_join.beginning(own, levels, overlap) for own in (a, b)))
        shared = set(overlap.levels(len(a))) & set(overlap.levels(len(b)))
        assert any(len(similarity_join._pairs(both, similarity_join._classes(level))) for level in shared)


def test_an_empty_table_gives_no_rows(spark):
    assert join_alike(spark.createDataFrame([], "doc_id long, text string")).collect() == []
