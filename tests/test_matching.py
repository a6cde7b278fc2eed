"""Matching registrations; people and faults are made up for the test."""

import datetime as dt
import random

import pytest

from wardline.operators import matching

SCHEMA = "reg_id string, birth_date date, street string, sex string, race string, ethnicity string, city string, county string, zip string"


def _people(n, rng):
    return [dict(reg_id=f"r{i}", birth_date=dt.date(1940, 1, 1) + dt.timedelta(rng.randrange(9000)),
                 street=f"{rng.randrange(9999)} {rng.choice(['Oak', 'Elm', 'Bay', 'Hill'])} {rng.choice(['St', 'Ave'])}",
                 sex=rng.choice("FM"), race=rng.choice(["white", "black", "asian"]), ethnicity=rng.choice(["hispanic", "nonhispanic"]),
                 city=f"City {rng.randrange(30)}", county=f"County {rng.randrange(9)}", zip=str(90000 + rng.randrange(40)))
            for i in range(n)]


def _frame(spark, people):
    return spark.createDataFrame([tuple(p.values()) for p in people], SCHEMA)


def test_second_registrations_are_found_and_relatives_are_not(spark):
    rng = random.Random(3)
    people = _people(900, rng)
    known = set()
    for i, p in enumerate(people[:120]):
        again = dict(p, reg_id=p["reg_id"] + "-2")
        if i % 4 == 1:
            again["birth_date"] -= dt.timedelta(1)
        elif i % 4 == 2:
            again["street"] = again["street"].replace(" ", "", 1)
        elif i % 4 == 3:
            again.update(city=None, zip=None, sex=None)
        people.append(again)
        known.add((p["reg_id"], again["reg_id"]))
    for p in people[200:240]:  # twins of the other sex with other details, and a spouse at the same address
        people.append(dict(p, reg_id=p["reg_id"] + "-spouse", birth_date=p["birth_date"] + dt.timedelta(700)))
        people.append(dict(p, reg_id=p["reg_id"] + "-other", street="1 Far Rd", city="City x", county="c", zip="1"))
    people.append(dict(people[0], reg_id="no-street", street=None))
    found = matching.same_person_pairs(_frame(spark, people))
    rows = found.collect()
    assert {(r.reg_a, r.reg_b) for r in rows} == known and len(rows) == len(known)
    assert all(0.5 <= r.probability <= 1 for r in rows)
    quality = matching.pair_quality(found, spark.createDataFrame([*known, ("x", "y")], "reg_a string, reg_b string")).first()
    assert quality.precision == 1 and quality.recall == pytest.approx(120 / 121)


def test_no_pairs(spark):
    for people in ([], _people(1, random.Random(1))):
        assert matching.same_person_pairs(_frame(spark, people)).count() == 0


def test_rare_agreement_weighs_more():
    """Two patterns with the same number of agreeing fields: the one with rarer values is the likelier match."""
    chance = {f: {"agree": 0.5, "near": 0.0, "differ": 0.5, "missing": 1.0} for f in matching.FIELDS}
    chance["birth_date"] = {"agree": 1e-4, "near": 2e-4, "differ": 0.9997, "missing": 1.0}
    chance["street"] = {"agree": 1e-4, "near": 1e-3, "differ": 0.9989, "missing": 1.0}
    all_agree = ("agree",) * 8
    no_date = ("differ", *all_agree[1:])
    no_sex = ("agree", "agree", "differ", *all_agree[3:])
    odds = matching.learn_weights({all_agree: 100, no_date: 3, no_sex: 3}, chance, 1e6)
    assert odds[all_agree] > odds[no_sex] > odds[no_date]
    assert matching.learn_weights({}, chance, 0) == {}
