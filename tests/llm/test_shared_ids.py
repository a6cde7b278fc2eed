"""Documents that share an id, or have none, are judged one by one."""

import numpy as np

from wardline.llm import near_duplicates, quality_classifier

SCHEMA = "doc_id long, text string, source string, lang string"


def _texts(df):
    return sorted((r.doc_id or 0, r.text) for r in df.collect())


def test_one_of_each_keeps_every_different_text(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (2, a + " end"), (None, c), (None, c), (None, b), (3, "")]
    docs = spark.createDataFrame([(i, t, "web", "en") for i, t in rows], SCHEMA)
    assert _texts(near_duplicates.one_of_each(docs)) == sorted([(1, a), (1, b), (0, c), (3, "")])


def test_only_bad_texts_are_rejected(spark):
    # a model made up for the test, to which upper case is bad
    model = quality_classifier.Evidence(-5.0, np.array([0, 0, 20.0, 0, 0, 0, 0]), np.zeros(quality_classifier.WORD_SLOTS), 0.3)
    rows = [(1, "good words"), (1, "BAD WORDS"), (None, "BAD WORDS"), (None, "good words")]
    docs = spark.createDataFrame([(i, t, None, "en") for i, t in rows], SCHEMA)
    assert _texts(quality_classifier.good_documents(docs, model)) == [(0, "good words"), (1, "good words")]
