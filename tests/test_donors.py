"""Drawn donors: the cells, the chances and the independence of partitions."""

from collections import Counter

from pyspark.sql import functions as F

from tests.compare import data_dir, rows_of_spark
from wardline.operators.donors import draw_donors
from wardline.plans import rules

DETAILS = ["county", "ethnicity", "race"]


def _frames(spark):
    # invented donors: a full cell, a thin one, one with nulls
    donors = [("A", "h", "w", i, f"l{i % 3}") for i in range(6)] + [("A", "h", "b", 10, "x"), ("A", None, "w", 11, "y")] + [
        (None, None, None, 20 + i, "z") for i in range(5)]
    asked = [("A", "h", "w"), ("A", "h", "b"), ("A", None, "w"), (None, None, None), ("B", "h", "w"), (None, "h", "w")]
    recipients = [(*cell, 1000 * k + i) for k, cell in enumerate(asked) for i in range(300)]
    return (spark.createDataFrame(recipients, "county string, ethnicity string, race string, src_order long"),
            spark.createDataFrame(donors, "county string, ethnicity string, race string, donor_order long, language string"))


def test_cells_widen_until_they_hold_enough_donors(spark):
    recipients, donors = _frames(spark)
    drawn = draw_donors(recipients, donors, DETAILS, "src_order", "donor_order", "language")
    rows = drawn.collect()
    assert len(rows) == 1800
    fits = {0: (0, set(range(6))), 1: (1, {*range(6), 10}), 2: (2, {*range(6), 10, 11}), 3: (0, {20, 21, 22, 23, 24}),
            4: (3, {*range(6), 10, 11, 20, 21, 22, 23, 24}), 5: (2, {20, 21, 22, 23, 24})}
    for cell, (ignored, possible) in fits.items():
        own = [r for r in rows if r.src_order // 1000 == cell]
        times = Counter(r.donor_order for r in own)
        assert {r.ignored for r in own} == {ignored} and times.keys() == possible
        mean = 300 / len(possible)
        assert all(abs(n - mean) < 4 * mean ** 0.5 for n in times.values())
    languages = {r.donor_order: r.language for r in donors.collect()}
    assert all(r.language == languages[r.donor_order] for r in rows)
    again = draw_donors(recipients.repartition(7), donors.orderBy(F.rand(3)), DETAILS, "src_order", "donor_order", "language")
    assert rows_of_spark(again) == rows_of_spark(drawn)


def test_without_donors(spark):
    recipients, donors = _frames(spark)
    rows = draw_donors(recipients, donors.limit(0), DETAILS, "src_order", "donor_order", "language").collect()
    assert len(rows) == 1800 and {tuple(r)[1:] for r in rows} == {(3, None, None)}


def test_stored_tables(spark):
    folder = data_dir("sf0.01")
    read = {t: [r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ("patients", "observations", "encounters")}
    people = {p["patient_id"]: tuple(p[d] for d in DETAILS) for p in read["patients"]}
    donors = {o["src_order"]: o for o in read["observations"]
              if o["description"] == "Preferred language" and o["value"] and o["patient_id"] in people}
    stated = {o["encounter_id"] for o in donors.values()}
    wanted = {e["src_order"]: people[e["patient_id"]] for e in read["encounters"] if e["encounter_class"] == "inpatient"
              and e["patient_id"] in people and e["encounter_id"] not in stated}
    sizes = Counter(people[o["patient_id"]][:3 - k] for o in donors.values() for k in range(4))
    rows = rules.language_donors(spark, folder).collect()
    assert sorted(r.src_order for r in rows) == sorted(wanted)
    for r in rows:
        own = wanted[r.src_order]
        assert r.ignored == next((k for k in range(3) if sizes[own[:3 - k]] >= 5), 3)
        donor = donors[r.donor_order]
        assert people[donor["patient_id"]][:3 - r.ignored] == own[:3 - r.ignored] and donor["value"] == r.language
