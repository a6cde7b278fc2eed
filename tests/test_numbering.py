"""Distributed numbering against a single-task window on the same rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators import numbering


def _rows(n, seed=3):
    rng = random.Random(seed)
    # one key holds about a third of the rows; ties in the order key are kept
    return [(rng.randint(0, 50), i, "hot" if rng.random() < 0.33 else rng.choice(["a", "b", None, f"k{i}"]))
            for i in range(n)]


def test_number_rows_matches_row_number(spark):
    df = spark.createDataFrame(_rows(5000), "grp int, pos int, key string").repartition(7)
    got = numbering.number_rows(df, [F.col("grp"), F.col("pos")], "counter")
    naive = df.withColumn("want", F.row_number().over(Window.orderBy("grp", "pos")))
    joined = got.join(naive, ["grp", "pos"])
    assert joined.filter(F.col("counter") != F.col("want")).count() == 0
    assert got.count() == 5000
    assert got.agg(F.min("counter"), F.max("counter")).first() == (1, 5000)


def test_running_distinct_matches_naive(spark, monkeypatch):
    monkeypatch.setattr(numbering, "COUNTER_BLOCK", 97)
    df = spark.createDataFrame(_rows(3000, 5), "grp int, pos int, key string")
    numbered = numbering.number_rows(df, [F.col("grp"), F.col("pos")], "counter")
    got = numbering.running_distinct_count(numbered, F.coalesce(F.col("key"), F.lit("null")), "counter", "seen")
    rows = sorted((r.counter, r.key, r.seen) for r in got.collect())
    seen, want = set(), []
    for counter, key, _ in rows:
        seen.add(key if key is not None else "null")
        want.append(len(seen))
    assert [r[2] for r in rows] == want
