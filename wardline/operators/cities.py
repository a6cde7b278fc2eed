"""Misspelled cities: the nearest entry of the city table by number of edits.

Two texts that are at most k edits apart become equal once up to k characters are deleted from each.  So
both sides are indexed by what deletions leave of them and joined on that, by equality; only pairs that meet
there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.lookups import city_lookup

MAX_EDITS = 2
# Shorter cities may differ by one edit only.
LONG_CITY = 8


def _one_less(text: Column) -> Column:
    """Every text that is left when one character of ``text`` goes."""
    left = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, left).otherwise(F.array().cast("array<string>"))


def deletions(text: Column, edits: Column) -> Column:
    """``text`` and all that is left of it after up to ``edits`` (1 or 2) deletions."""
    once = _one_less(text)
    twice = F.when(edits > 1, F.flatten(F.transform(once, _one_less))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(text), once, twice))


def city_key(city: Column) -> Column:
    """Upper case without outer spaces."""
    return F.upper(F.trim(city))


def nearest_cities(cities: DataFrame, city_county: DataFrame) -> DataFrame:
    """(city, matched_city, edits, county) of every distinct non-null ``city``.

    A city of the table is near if one edit (an inserted, deleted or replaced character) leads to it, or two
    if the given city has LONG_CITY characters or more.  The nearest is the match; if two are equally near, or
    none is, the city stays unmatched.  Accents count as differences; case and outer spaces don't.
    """
    known = city_county.groupBy(city_key(F.col("city")).alias("matched_city")).agg(F.max_by("county", "src_order").alias("county"))
    texts = cities.select("city").filter(F.col("city").isNotNull()).distinct().withColumn("_key", city_key(F.col("city")))
    longest = known.agg(F.max(F.length("matched_city"))).first()[0] or 0
    # longer texts can't be near any city, and would have very many deletions
    given = texts.select("_key").distinct().filter(F.length("_key") <= longest + MAX_EDITS).withColumn(
        "_allowed", F.when(F.length("_key") >= LONG_CITY, MAX_EDITS).otherwise(1))
    index = known.select("matched_city", F.explode(deletions(F.col("matched_city"), F.lit(MAX_EDITS))).alias("_left"))
    met = given.select("*", F.explode(deletions(F.col("_key"), F.col("_allowed"))).alias("_left")).join(index, "_left")
    near = met.select("_key", "_allowed", "matched_city").distinct().withColumn(
        "edits", F.levenshtein("_key", "matched_city")).filter(F.col("edits") <= F.col("_allowed"))
    ranked = near.groupBy("_key", "edits").agg(F.count(F.lit(1)).alias("_n"), F.min("matched_city").alias("matched_city"))
    best = ranked.groupBy("_key").agg(F.min(F.struct("edits", "_n", "matched_city")).alias("_best")).filter("_best._n = 1")
    matched = best.select("_key", F.col("_best.matched_city").alias("matched_city"), F.col("_best.edits").alias("edits"))
    return texts.join(matched.join(known, "matched_city"), "_key", "left").select("city", "matched_city", "edits", "county")


def forgiving_city_lookup(cities: DataFrame, city_county: DataFrame) -> DataFrame:
    """``city_lookup`` with further keys for the misspelled ``cities`` that have a match."""
    exact = city_lookup(city_county)
    repaired = nearest_cities(cities, city_county).filter(F.col("matched_city").isNotNull()).groupBy(
        F.upper("city").alias("city_key")).agg(F.first("county").alias("county_name"))
    return exact.unionByName(repaired.join(exact, "city_key", "left_anti"))
