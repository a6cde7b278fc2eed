"""Shards keep equal texts together; quality limits follow their group."""

import numpy as np

from tests.compare import data_dir
from wardline.llm import quality_rules, sharding
from wardline.llm.tables import read_documents


def test_equal_texts_share_a_shard_and_shards_are_equal(spark):
    docs = read_documents(spark, data_dir("sf0.01"))
    rows = sharding.document_shards(spark, data_dir("sf0.01")).join(docs, "doc_id").select("text", "shard", "size").toPandas()
    assert len(rows) == docs.count()
    assert rows.groupby("text", dropna=False)["shard"].nunique().max() == 1
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and sizes.max() < 1.01 * sizes.min()


def test_a_group_of_copies_larger_than_a_shard(spark):
    texts = ["copied " * 10] * 300 + [f"text number {i} " * 5 for i in range(500)]  # made up
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    rows = sharding.shard_documents(docs, 8).toPandas()
    copied = set(rows[rows.doc_id < 300]["shard"])
    sizes = rows[rows.doc_id >= 300].groupby("shard")["size"].sum()
    assert len(rows) == 800 and len(copied) == 1 and not copied & set(sizes.index)
    assert len(sizes) == 7 and sizes.max() < 1.05 * sizes.min()


def test_room_levels_the_shards():
    assert sharding.place_large([9, 5, 4, 1], 3) == ([0, 1, 2, 2], [9, 5, 5])
    assert sharding.room_left([9, 5, 5], 4) == [(1, 2.0), (2, 2.0)]
    assert sharding.room_left([9, 5, 5], 11) == [(0, 1.0), (1, 5.0), (2, 5.0)]


def _counts(spark, groups):
    rows = [(lang, source, 100, int(500 + chars), int(symbols), 0, 0) for lang, source, values in groups for chars, symbols in values]
    return spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, "
                                       "n_dup_lines long, n_repeat_words long")


def test_limits_are_those_of_plain_quantiles(spark):
    """Without blending, a limit is that of the group's own sorted values."""
    draw = np.random.default_rng(1)
    code, prose = [np.column_stack([draw.integers(0, 90, 400), draw.poisson(mean, 400)]) for mean in (30, 1)]
    limits = quality_rules.adaptive_limits(_counts(spark, [("en", "code", code), ("en", None, prose)]), ("lang", "source"), prior_texts=0)
    found = {r._by_source: r for r in limits.collect()}
    for source, values in (("code", code), (None, prose)):
        own = np.sqrt((values[:, 1] + 0.375) / 100)
        middle, upper = np.quantile(own, [0.5, quality_rules.UPPER], method="inverted_cdf")
        assert abs(found[source].limit_n_symbols - (upper + quality_rules.FENCE * (upper - middle))) < 0.1
    assert found["code"].limit_n_symbols > found[None].limit_n_symbols + 0.3


def test_small_groups_lean_on_their_language(spark):
    common, odd = [(i % 50, 1 + i % 3) for i in range(3000)], [(i % 50, 60 + i % 9) for i in range(3000)]
    def limit(size):
        rows = _counts(spark, [("en", "web", common), ("en", "code", odd[:size])])
        found = quality_rules.adaptive_limits(rows, ("lang", "source")).collect()
        return {r._by_source: r.limit_n_symbols for r in found}
    few, more, many = limit(5), limit(100), limit(2000)
    assert abs(few["code"] - few["web"]) < 0.1 < more["code"] - more["web"]
    assert many["code"] > 0.8


def test_texts_are_judged_by_their_own_group(spark):
    """The same share of symbols is usual in one source and an outlier in another; texts are made up."""
    words = [f"word{i}" for i in range(60)]
    symbols = [" ".join(words + ["#"] * (20 + i % 7)) for i in range(600)]
    plain = [" ".join(words + [f"more{i}"]) for i in range(600)]
    rows = [(i, t, "en", "code") for i, t in enumerate(symbols)] + [(1000 + i, t, "en", "web") for i, t in enumerate(plain)]
    mixed = " ".join(w + " #" if i % 3 == 0 else w for i, w in enumerate(words))
    rows += [(5000, mixed, "en", "code"), (5001, mixed, "en", "web"), (5002, None, None, None), (5003, "", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert [kept[i] for i in (5000, 5001, 5002, 5003)] == [True, False, False, False]
    assert all(kept[1000 + i] for i in range(600))
