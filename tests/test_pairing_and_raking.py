"""Matched controls and calibrated weights on made-up rows."""

from collections import Counter

import numpy as np

from wardline.operators.pairing import matched_controls
from wardline.operators.raking import calibrated_weights

GROUPS = [("A", 4), ("A", 5), (None, 4), ("B", None)]


def _people(spark, prefix, counts):
    rows = [(f"{prefix}{g}-{i}", *GROUPS[g]) for g, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows, "patient_id string, county string, age_band int").repartition(5)


def test_as_many_cases_as_possible_have_a_control_of_their_own(spark):
    cases, controls = _people(spark, "case", [30, 3, 5, 2]), _people(spark, "control", [12, 9, 5, 0])
    rows = matched_controls(cases, controls, ["county", "age_band"], "patient_id").collect()
    assert len({r.case_id for r in rows}) == len(rows) == 40
    found = Counter((r.county, r.age_band) for r in rows if r.control_id)
    assert found == {("A", 4): 12, ("A", 5): 3, (None, 4): 5}
    used = [r.control_id for r in rows if r.control_id]
    assert len(set(used)) == len(used)
    assert all(r.control_id[7] == r.case_id[4] for r in rows if r.control_id)
    again = matched_controls(cases.repartition(2), controls.coalesce(1), ["county", "age_band"], "patient_id").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert matched_controls(cases.limit(0), controls, ["county", "age_band"], "patient_id").count() == 0


def test_weights_add_up_to_both_totals(spark):
    draw = np.random.default_rng(2)
    rows = [(i, str(draw.choice(["a", "b", "c"])), str(draw.choice(["F", "M"]))) for i in range(500)] + [(900, "d", "F"), (901, None, "M")]
    wanted = {"hospital": {"a": 100.0, "b": 300.0, "c": 50.0}, "sex": {"F": 250.0, "M": 200.0}}
    totals = {c: spark.createDataFrame(list(v.items()), f"{c} string, total double") for c, v in wanted.items()}
    found = calibrated_weights(spark.createDataFrame(rows, "id long, hospital string, sex string"), totals).toPandas()
    assert len(found) == 500
    for column, sums in wanted.items():
        assert np.allclose(found.groupby(column)["weight"].sum().to_dict()[next(iter(sums))], next(iter(sums.values())))
        assert np.allclose(sorted(found.groupby(column)["weight"].sum()), sorted(sums.values()))
    # row by row, the slow way
    plain = np.ones(500)
    for _ in range(100):
        for column, sums in wanted.items():
            for value, total in sums.items():
                mine = (found[column] == value).to_numpy()
                plain[mine] *= total / plain[mine].sum()
    assert np.allclose(found["weight"], plain, rtol=1e-7)
    assert calibrated_weights(spark.createDataFrame([], "id long, hospital string, sex string"), totals).count() == 0
