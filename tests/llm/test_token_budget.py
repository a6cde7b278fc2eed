"""Texts without white space are cut inside, not lost."""

from tokenizers import Tokenizer

from wardline.llm import tables, token_counts


def test_a_budget_that_ends_inside_a_piece_keeps_its_start(spark):
    path = tables.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["日本語のテキスト" * 50, "x9Qz7" * 200, "some words, then " + "é日" * 300]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.token_counts(docs, path, 50).collect():
        kept = texts[r.doc_id].encode()[:r.bytes_within_limit].decode()
        assert 40 <= len(library.encode(kept, add_special_tokens=False).ids) <= 50
