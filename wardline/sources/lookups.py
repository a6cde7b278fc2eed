"""Lookups prepared from the fixed-size lookup exports.

Keys and values lose leading spaces only (trailing spaces and case are
meaningful); when a key repeats, its latest row (highest ``src_order``)
wins, even if that row's value is empty or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import codes


def _latest(df: DataFrame, key: str, value: str) -> DataFrame:
    trimmed = df.select(
        F.ltrim(F.col(key)).alias(key), F.ltrim(F.col(value)).alias(value), "src_order")
    return trimmed.groupBy(key).agg(
        F.max(F.struct(F.col("src_order"), F.col(value))).getField(value).alias(value))


def crosswalk_lookup(code_crosswalk: DataFrame) -> DataFrame:
    """snomed_code -> icd_code, one row per trimmed concept code."""
    return _latest(code_crosswalk, "snomed_code", "icd_code")


def registry_lookup(hospital_registry: DataFrame) -> DataFrame:
    """Facility name -> state facility id (``hcai_id``), one row per trimmed name."""
    return _latest(hospital_registry, "name", "hcai_id")


def city_lookup(city_county: DataFrame) -> DataFrame:
    """Upper-case city -> county name, the latest row of each city."""
    return city_county.groupBy(F.upper("city").alias("city_key")).agg(
        F.max_by("county", "src_order").alias("county_name"))


def learned_city_county(patients: DataFrame) -> DataFrame:
    """A city_county table from the patients' own California addresses, for exports that bring none.

    A city gets the county seen most often with it (ties: the first name in alphabetical order).
    """
    county = F.replace(F.col("county"), F.lit(" County"), F.lit(""))
    pairs = patients.filter(
        (F.col("state") == "California") & county.isin(*codes.CALIFORNIA_COUNTIES)
    ).select(F.upper(F.trim(F.col("city"))).alias("city"), county.alias("county"))
    counted = pairs.filter(F.col("city") != "").groupBy("city", "county").count()
    best = F.min(F.struct(F.negative(F.col("count")).alias("rank"), F.col("county")))
    return counted.groupBy("city").agg(best.alias("_best")).select(
        F.lit(0).cast("long").alias("src_order"), "city", F.col("_best.county").alias("county"))
