"""Ranked search against scoring every document for every item."""

import pytest

from tests.compare import data_dir
from tests.llm import plain_versions as plain
from wardline.llm import lexical_search, tables

WORDS = [f"w{i}" for i in range(90)]
# invented texts: null, empty, copies (ties), shared and rare terms, case, characters beyond ASCII, a long one
TEXTS = [None, "", "?!", "alpha beta", "alpha beta", "Alpha BETA gamma", "alpha " * 50, "日本語 alpha Ünï_ünï", "delta",
         " ".join(WORDS), " ".join(WORDS[:70]), "beta gamma " * 30_000]
ITEMS = [(1, "alpha beta"), (1, "Gamma!"), (2, None), (3, "nothing here"), (None, "日本語 delta"), (4, " ".join(WORDS[5:])), (5, "")]


def _key(row):
    return repr(row)


def _ranked(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=_key)


@pytest.mark.parametrize("size,pass_terms", [(3, 10), (50, 1000)])
def test_small_tables(spark, size, pass_terms):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(None, "alpha beta", None, None), (3, "alpha beta", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, score int").repartition(3)
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, rank int")
    got = _ranked(lexical_search.ranked_documents(docs, items, size, pass_terms=pass_terms))
    assert got == sorted(plain.ranked([r[:2] for r in rows], ITEMS, size), key=_key)
    assert _ranked(lexical_search.ranked_documents(docs.limit(0), items)) == []
    assert _ranked(lexical_search.ranked_documents(docs, items.limit(0))) == []


def test_stored_tables(spark):
    folder = data_dir("sf0.01")
    docs = [tuple(r) for r in tables.read_documents(spark, folder).select("doc_id", "text").collect()]
    items = [tuple(r) for r in tables.read_corpus_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    assert _ranked(lexical_search.benchmark_rankings(spark, folder)) == sorted(plain.ranked(docs, items, 50), key=_key)


def test_blocks_with_many_terms(spark, monkeypatch):
    """The list of an item carries over from block to block, and groups beyond it are not scored."""
    rows = [(i, " ".join(WORDS[i % 7:i % 50 + 8])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        items = spark.createDataFrame([(4, " ".join(WORDS[:70]))], "item_id long, text string")
        got = _ranked(lexical_search.ranked_documents(docs, items, 20))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(plain.ranked(rows, [(4, " ".join(WORDS[:70]))], 20), key=_key)
