"""Ranked search against SQL that scores every document."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from farebox.llm import lexical_search, queries
from farebox.llm.lexical_search import search
from farebox.llm.reference_sql import SEARCH_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_benchmark_search_equals_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    assert_same_rows(queries.benchmark_search(spark, root), connection, SEARCH_SQL)


def made_up(rng: random.Random) -> tuple[list, list]:
    """Documents and items of few words, so that many scores are equal; with odd rows."""
    words = [f"w{i}" for i in range(30)] + ["É", "naïve", "X9", "東京"]
    texts = [" ".join(rng.choices(words, weights=range(34, 0, -1), k=rng.randint(1, 40))) for _ in range(300)]
    texts += [texts[0], texts[0], None, "", " .,;- ", "w3." * 30_000, "W1-w2/W3_w4", "unseen"]
    documents = [(3 * i, text, "x") for i, text in enumerate(texts)]
    items = [(i, " ".join(rng.sample(words, rng.randint(1, 9))), 1) for i in range(40)]
    return documents, items + [(50, None, 1), (51, "", 1), (52, "absent", 1), (7, "w29 naïve", 1), (7, "w29 naïve", 1)]


def test_small_rows_equal_sql(spark, monkeypatch):
    documents, items = made_up(random.Random(2))
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 15)
    found = search(spark.createDataFrame(documents, "doc_id long, text string, rank string"),
                   spark.createDataFrame(items, "item_id long, text string, score int"))
    connection = duckdb.connect()
    connection.register("documents", pd.DataFrame(documents, columns=["doc_id", "text", "rank"]))
    connection.register("benchmark", pd.DataFrame(items, columns=["item_id", "text", "score"]))
    assert sorted(map(tuple, found.collect())) == sorted(connection.sql(SEARCH_SQL).fetchall())


def test_empty_tables(spark):
    documents, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert search(documents, some.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert search(some, items).collect() == []
