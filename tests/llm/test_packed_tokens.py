"""Packed rows hold the training sequences themselves."""

from tokenizers import Tokenizer

import corpus_pipeline
from wardline.llm import tables


def test_sequences_can_be_built_from_the_result(spark):
    texts = [(1, "some words here"), (1, "other words"), (None, "no id"), (2, "long text " * 6000), (3, ""), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = corpus_pipeline.packing(spark, docs, "").collect()
    library = Tokenizer.from_file(tables.tokenizer_file("word_bpe_49k.json"))
    pieces = {}
    for r in rows:
        assert len(r.tokens) == r.n_tokens and r.bin_offset + r.n_tokens < r.bin_size
        pieces.setdefault(r.doc_id, []).append((r.first_token, r.tokens))
    ids = {text: library.encode(text, add_special_tokens=False).ids for _, text in texts if text}
    assert sorted(t for _, t in pieces[1]) == sorted([ids["some words here"], ids["other words"]])
    assert [t for _, t in pieces[None]] == [ids["no id"]]
    assert sum((t for _, t in sorted(pieces[2])), []) == ids["long text " * 6000]
    assert set(pieces) == {1, 2, None}
