"""Periodic runs against a plain search of every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farebox.llm.periodic_runs import Repetition, find_periodic_runs, periodic_runs


def plain_runs(words: list, least: Repetition = Repetition()) -> list[tuple[int, int, int]]:
    n, runs = len(words), []

    def period(part: list) -> int:
        return next(q for q in range(1, len(part) + 1) if part[q:] == part[:-q])

    for q in range(1, n):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if length >= least.length(q) and period(words[at:at + length]) == q:
                runs.append((at, length, q))
            at = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def made_up_words(rng: random.Random) -> list[int]:
    """Random words with stretches repeated several times, some of them with a repeated stretch inside."""
    words: list[int] = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.3:
            part = part * rng.randint(1, 5) + [7]
        words += part * rng.choice((1, 1, 2, 4, 5, 9)) + part[:rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("least", [Repetition(), Repetition(words=20, times=3), Repetition(words=2, times=5)])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(3)
    cases = [[], [1], [1] * 5, [1] * 6, [1] * 3000, [1, 2] * 4, [1, 2] * 3 + [1], *(made_up_words(rng) for _ in range(600))]
    for words in cases:
        assert periodic_runs(np.array(words, np.int64), least) == plain_runs(words, least), words


def test_texts_are_collapsed(spark):
    rng = random.Random(8)
    texts = {i: " ".join(f"w{w}" for w in made_up_words(rng)) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \t\n ", 103: "no\x0bno\x0cno  no\rno\nno", 104: "No no " * 3, 105: "ha " * 50_000,
              106: "é é é é " * 3, 107: texts[3]}
    rows = [(i, text, "mine", 3) for i, text in texts.items()] + [(3, texts[3], None, None), (None, "a " * 9, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    found = find_periodic_runs(documents).collect()
    assert len(found) == len(rows)
    for (doc_id, text, *_), row in zip(sorted(rows, key=str), sorted(found, key=lambda r: str((r.doc_id, texts.get(r.doc_id, "a " * 9)))), strict=True):
        words = (text or "").encode().split()
        runs = [(0, 50_000, 1)] if doc_id == 105 else plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.doc_id == doc_id and [tuple(run) for run in row.runs] == runs
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_an_empty_table_has_no_rows(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
