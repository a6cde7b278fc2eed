"""Benchmark items are found in a text though some of their words were changed."""

from wardline.llm import decontamination


def test_an_item_with_every_tenth_word_changed_is_cut_out(spark):
    words = [f"w{i}" for i in range(80)]
    copy = [f"new{i}" if i % 10 == 9 else w for i, w in enumerate(words)]
    half = words[:9] + ["other"] * 60 + words[69:78]  # too little of the item
    rows = [(1, f"before {' '.join(copy)} after"), (2, " ".join(half)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "one two")], "item_id long, text string")
    got = {r.doc_id: r.text for r in decontamination.without_benchmark(docs, items).collect()}
    assert got == {1: "before  new79 after", 2: rows[1][1], 3: None}
    assert decontamination.benchmark_matches(docs, items).filter("n_hit > 0").count() == 0
