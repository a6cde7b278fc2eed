"""The corpus operators against plain versions, over the smallest tables and over rows made up here."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import data_dir
from tests.llm import plain_versions as plain
from wardline.llm import (decontamination, language_id, near_duplicates, packing, quality_classifier, quality_rules,
                          repeated_spans, sharding, tables, token_counts, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, anchor int"
WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[:80])
# invented texts: null, empty, blank, copies, near copies, a shared passage, characters beyond ASCII, a long one
TEXTS = [None, "", " \n\t", "one two", "one two", PASSAGE, PASSAGE + " more", "x " + PASSAGE + " y", " ".join(WORDS[100:200]),
         "Ünïcode 日本語 <|endoftext|> it's #1\x00 " * 20, "ab" * 300, "same line\nsame line\n\nother", " ".join(WORDS * 40), "!!!"]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with nulls everywhere, a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "web", None, "extra", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[8]], SCHEMA).repartition(3)


def _tables(spark, odd):
    stored = tables.read_documents(spark, data_dir("sf0.001"))
    return [odd, stored, odd.limit(0)]


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select("doc_id", *columns).collect())


def _expected(docs, function):
    rows = docs.select("doc_id", "text").collect()
    return sorted((r.doc_id, *x) for r, x in zip(rows, function([r.text for r in rows])))


def test_repeated_windows(spark, odd):
    for docs in _tables(spark, odd):
        got = _rows(repeated_spans.repeat_digests(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256")
        assert got == _expected(docs, plain.repeats)


def test_repeated_windows_of_a_common_passage_meet_across_shards(spark):
    texts = [f"{i} {PASSAGE} {i * 7}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_spans.repeated_spans(docs, shard_passages=3)
    assert found.count() == 40
    assert _rows(repeated_spans.repeat_digests(docs), "n_removed") == [
        (i, n) for i, (_, n, _, _) in enumerate(plain.repeats(texts))]


def test_near_duplicates(spark, odd):
    for docs in _tables(spark, odd):
        rows = docs.select("doc_id", "text").collect()
        want = plain.near_duplicates([tuple(r) for r in rows])
        got = _rows(near_duplicates.near_duplicates(docs), "class_id", "text_id", "n_links")
        assert got == sorted((r.doc_id, *want[r.doc_id]) for r in rows)


def test_near_duplicates_in_blocks(spark):
    """A group of near copies that is larger than a block loses no link."""
    texts = [" ".join(WORDS[:100] + [f"end{i}"]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _rows(near_duplicates.near_duplicates(docs, block_texts=7), "class_id", "n_links") == [(i, 0, 29) for i in range(30)]


def test_benchmark_matches(spark, odd):
    items = [(1, PASSAGE), (2, "one two"), (3, None), (4, "..."), (5, " ".join(WORDS[95:107])), (6, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    stored = tables.read_corpus_table(spark, data_dir("sf0.001"), "benchmark")
    for docs in _tables(spark, odd):
        for table in (benchmark, stored, benchmark.limit(0)):
            pairs = [(r.item_id, r.text) for r in table.select("item_id", "text").collect()]
            for part_words in (20, 500_000):
                got = decontamination.benchmark_matches(docs, table, part_words=part_words)
                assert _rows(got, "n_words", "n_hit", "items") == _expected(docs, lambda t: plain.benchmark_hits(t, pairs))


def test_benchmark_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, f"before, {PASSAGE}! after é"), (2, None)], "doc_id long, text string")
    got = decontamination.without_benchmark(docs, spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"))
    assert _rows(got, "text") == [(1, "before, ! after é"), (2, None)]


def test_token_counts(spark, odd):
    path = tables.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    def count(texts):
        found = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        return [(len((t or "").encode()), n, n > 50) for t, n in zip(texts, found)]

    for docs in _tables(spark, odd):
        assert _rows(token_counts.token_counts(docs, path, 50), "n_bytes", "n_tokens", "over_limit") == _expected(docs, count)


def test_quality_rules(spark, odd):
    for docs in _tables(spark, odd):
        judged = quality_rules.judge_quality(docs)
        assert _rows(judged, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == _expected(
            docs, lambda texts: map(plain.text_counts, texts))
        assert judged.filter("kept and (n_words < 50 or 100 * n_repeat_words > 50 * n_words)").count() == 0


def test_packing_keeps_every_token(spark):
    lengths = spark.createDataFrame([(1, 0), (2, 20_000), (3, 8191), (4, 5), (4, 5), (5, 700)], "doc_id long, n_tokens long")
    rows = packing.pack_documents(lengths).collect()
    assert sum(r.n_tokens for r in rows) == 20_000 + 8191 + 10 + 700
    bins = {}
    for r in rows:
        bins.setdefault((r.bin_id, r.bin_size), []).append((r.bin_offset, r.bin_offset + r.n_tokens + 1))
    for (_, size), places in bins.items():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= size
        assert all(a[1] == b[0] for a, b in zip(places, places[1:]))
        assert size == min(s for s in packing.SIZES if s >= places[-1][1])
    assert packing.pack_documents(lengths.limit(0)).count() == 0


def test_shards_are_gapless_and_near_equal(spark, odd):
    for docs in _tables(spark, odd):
        rows = sharding.shard_documents(docs, 4).collect()
        assert len(rows) == docs.count()
        for shard in {r.shard for r in rows}:
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for r in sharding.shard_documents(odd, 4).collect():
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()))
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                    F.lit("en").alias("lang"), F.lit("web").alias("source"))
    sizes = [r["sum(size)"] for r in sharding.shard_documents(even, 8).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_language_of_held_out_documents(spark, odd):
    found = language_id.document_languages(spark, data_dir("sf0.01"))
    known = tables.read_documents(spark, data_dir("sf0.01")).select("doc_id", "lang").filter("lang is not null")
    rows = found.filter("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    model = language_id.fit_pieces([bytes([b]) for b in range(256)], {"a": [("aaa", 5)], "b": [("bbb", 5)]})
    got = {r.doc_id: r for r in language_id.identify_language(odd, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 13)] == ["und"] * 4 and 0 <= got[5].score <= 1
    assert language_id.identify_language(odd.limit(0), model).count() == 0


def test_quality_classifier_on_documents_it_has_not_seen(spark, odd):
    docs, labels = (tables.read_corpus_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = quality_classifier.labelled_sample(docs, labels.filter(~unseen))
    rows = quality_classifier.classify_quality(docs, model).join(labels.filter(unseen), "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.kept for r in rows if r.quality == 0 or r.toxic == 1]
    assert np.mean(clean) > 0.97 and np.mean(bad) < 0.1
    assert quality_classifier.classify_quality(odd, model).count() == odd.count()
    assert quality_classifier.good_documents(odd, quality_classifier.labelled_sample(odd, labels.limit(0))).count() == odd.count()
    assert quality_classifier.classify_quality(odd.limit(0), model).count() == 0


def test_url_rules_and_parts(spark):
    urls = [None, "", "no-scheme.net/x", "http://Sub.Example.NET/en/1?q=2", "http://example.net/fr/", "https://a.com/de/#x",
            "https://example.com/de/x", "https://www.example.com/de", "ftp://b.org/fr/?a", "x://notnet/", "http://a.net", "a\n://B.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.filter_urls(pages, url_filter.RULES).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in rows] == [plain.host_and_path(u) for u in urls]
    assert [r.rule for r in rows] == [None, None, None, "example.net/en/", "net/", None, "example.com/de/", None, "org/fr/",
                                      None, None, "net/"]
    assert {r.verdict for r in rows} <= {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0), url_filter.RULES).count() == 0


def test_a_rule_for_one_path_does_not_speak_for_its_domain(spark):
    pages = tables.read_corpus_table(spark, data_dir("sf0.1"), "pages")
    for rules in (url_filter.RULES, {"example.com/de/": "block"}):
        rest = url_filter.filter_urls(pages, rules).filter("rule is null and host like '%.example.com'")
        assert rest.filter("verdict = 'block'").count() < 0.25 * rest.count()


def test_pipeline_stages_take_odd_rows(spark, odd, tmp_path):
    for name in ("labels", "benchmark"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    docs = odd
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == odd.columns, name
        kept.write.parquet(str(tmp_path / hashlib.md5(name.encode()).hexdigest()))
        docs = spark.read.parquet(str(tmp_path / hashlib.md5(name.encode()).hexdigest()))
        assert docs.filter("_text = 'extra' and anchor = 7").count() == docs.count() > 0
    assert corpus_pipeline.packing(spark, docs, str(tmp_path)).count() > 0
