"""Finding people who were registered twice, by how well their details agree.

Each field of a pair either agrees, nearly agrees, differs or is missing on one side.  How much each
outcome speaks for one person is learned from the registrations themselves: how often it happens by chance
follows from the frequencies of the values, and how often it happens to the same person is found by
expectation maximisation, without known pairs.  Pairs are formed only where two details agree that two people
rarely share, so no block of the comparison holds more than a few registrations of different people.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import materialize

AGREE, NEAR, DIFFER, MISSING = "agree", "near", "differ", "missing"
# Details compared as they are. Birth dates may also be a day apart, streets a few characters.
PLAIN_FIELDS = ("sex", "race", "ethnicity", "city", "county", "zip")
FIELDS = ("birth_date", "street", *PLAIN_FIELDS)
STREET_EDITS = 2
# Characters at either end of a street that identify it together with a birth date.
STREET_END = 5
ROUNDS = 200


def candidate_pairs(registrations: DataFrame) -> DataFrame:
    """(reg_a, reg_b) of registrations that may be one person.

    They have the same street and birth dates at most a day apart, or the same birth date and the same
    beginning or end of the street.
    """
    day, street = F.unix_date("birth_date"), F.col("street")
    here = registrations.filter(day.isNotNull() & street.isNotNull()).select(
        "reg_id", day.alias("day"), "street", F.left(street, F.lit(STREET_END)).alias("head"),
        F.right(street, F.lit(STREET_END)).alias("tail"))

    def keys(kind: str, *parts: Column) -> Column:
        return F.xxhash64(F.lit(kind), *parts)

    by_street = keys("street", F.col("street"), F.col("day"))
    ends = [keys("head", F.col("head"), F.col("day")), keys("tail", F.col("tail"), F.col("day"))]
    # looking a day ahead from one side finds neighbours in either order
    ahead = here.select("reg_id", F.explode(F.array(by_street, keys("street", F.col("street"), F.col("day") + 1), *ends)).alias("key"))
    own = here.select(F.col("reg_id").alias("other"), F.explode(F.array(by_street, *ends)).alias("key"))
    return ahead.join(own, "key").filter("reg_id <> other").select(
        F.least("reg_id", "other").alias("reg_a"), F.greatest("reg_id", "other").alias("reg_b")).distinct()


def _outcome(name: str) -> Column:
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    near = F.lit(False)
    if name == "birth_date":
        near = F.abs(F.datediff(a, b)) == 1
    elif name == "street":
        near = F.levenshtein(a, b, STREET_EDITS) >= 0
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, AGREE).when(near, NEAR).otherwise(DIFFER).alias(name)


def chance_agreement(registrations: DataFrame) -> dict[str, dict[str, float]]:
    """How often two registrations agree, nearly agree or differ in each field if they are not one person."""
    total = registrations.count()

    def equal(value: Column) -> float:
        sizes = registrations.select(value.alias("value")).filter("value is not null").groupBy("value").count()
        known, same = sizes.agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
        return (same - known) / (known * (known - 1.0)) if known and known > 1 else 0.0

    floor = 1 / (total + 1.0) ** 2  # nothing is impossible
    out = {}
    for name in FIELDS:
        agree = max(equal(F.col(name)), floor)
        # two days of the calendar lie next to a date; a street with few other characters has the same end
        near = {"birth_date": 2 * agree, "street": max(equal(F.right("street", F.lit(STREET_END))), floor)}.get(name, 0.0)
        out[name] = {AGREE: agree, NEAR: near, DIFFER: max(1 - agree - near, floor), MISSING: 1.0}
    return out


def learn_weights(patterns: Mapping[tuple[str, ...], int], chance: Mapping[str, Mapping[str, float]],
                  all_pairs: float) -> dict[tuple[str, ...], float]:
    """Probability that the pairs of each pattern of outcomes are one person.

    ``patterns`` counts the compared pairs; all other pairs, of ``all_pairs``, are taken to be different people.
    """
    levels = (AGREE, NEAR, DIFFER)
    same = {name: {AGREE: 0.9, NEAR: 0.05, DIFFER: 0.05} for name in FIELDS}
    share = min(0.5, sum(patterns.values()) / all_pairs / 2) if all_pairs else 0.0
    odds: dict[tuple[str, ...], float] = {}
    for _ in range(ROUNDS):
        if not 0 < share < 1:
            break
        before = odds
        odds = {}
        for pattern in patterns:
            weight = math.log(share / (1 - share)) + sum(
                math.log(same[name][level] / chance[name][level]) for name, level in zip(FIELDS, pattern) if level != MISSING)
            odds[pattern] = 1 / (1 + math.exp(-max(min(weight, 700), -700)))
        if before and max(abs(odds[p] - before[p]) for p in odds) < 1e-9:
            break
        found = {p: n * odds[p] for p, n in patterns.items()}
        share = sum(found.values()) / all_pairs
        for i, name in enumerate(FIELDS):
            own = {level: 0.5 + sum(n for p, n in found.items() if p[i] == level) for level in levels
                   if level != NEAR or chance[name][NEAR] > 0}
            same[name] = {level: n / sum(own.values()) for level, n in own.items()}
    return odds


def same_person_pairs(registrations: DataFrame, at_least: float = 0.5) -> DataFrame:
    """(reg_a, reg_b, probability) of registrations that are probably one person.

    ``registrations`` has a unique ``reg_id`` and FIELDS.  A missing value speaks neither for nor against.
    Registrations without a birth date or street are not compared.
    """
    registrations = registrations.select("reg_id", *FIELDS)
    a, b = registrations.alias("a"), registrations.alias("b")
    pairs = candidate_pairs(registrations)
    compared = materialize(pairs.join(a, F.col("reg_a") == F.col("a.reg_id")).join(b, F.col("reg_b") == F.col("b.reg_id")).select(
        "reg_a", "reg_b", *[_outcome(name) for name in FIELDS]), "compared-pairs")
    # a row for each combination of outcomes, some thousand at most
    patterns = {tuple(row)[:-1]: row["count"] for row in compared.groupBy(*FIELDS).count().collect()}
    total = registrations.count()
    odds = learn_weights(patterns, chance_agreement(registrations), total * (total - 1) / 2)
    likely = [(*pattern, p) for pattern, p in odds.items() if p >= at_least]
    schema = ", ".join(f"{name} string" for name in FIELDS) + ", probability double"
    return compared.join(F.broadcast(registrations.sparkSession.createDataFrame(likely, schema)), list(FIELDS)).select(
        "reg_a", "reg_b", "probability")


def pair_quality(found: DataFrame, known: DataFrame, keys: Sequence[str] = ("reg_a", "reg_b")) -> DataFrame:
    """One row: pairs found, known and both, precision and recall."""
    both = found.select(*keys, F.lit(1).alias("_found")).join(known.select(*keys, F.lit(1).alias("_known")), list(keys), "full")
    counted = both.agg(F.count("_found").alias("found"), F.count("_known").alias("known"),
                       F.count(F.when(F.col("_found").isNotNull() & F.col("_known").isNotNull(), 1)).alias("right"))
    return counted.select("*", F.try_divide("right", "found").alias("precision"), F.try_divide("right", "known").alias("recall"))
