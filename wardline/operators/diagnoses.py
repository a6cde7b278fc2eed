"""Claim diagnoses: crosswalk translation, grouping and slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.lists import first_n_lists, whole_lists

# Principal diagnosis plus 24 further diagnosis slots.
DIAGNOSIS_SLOTS = 25


def mapped_claim_lines(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Claim lines whose diagnosis code maps to a non-empty ICD code.

    ``crosswalk`` is the prepared lookup (snomed_code, icd_code); codes must
    match exactly.
    """
    lookup = crosswalk.filter(F.col("icd_code") != "")
    joined = claims.join(lookup, claims["diagnosis_code"] == lookup["snomed_code"])
    return joined.select(
        F.col("src_order").alias("claim_order"),
        "encounter_id",
        "coverage_id",
        "icd_code",
        F.col("present_on_admission").alias("poa"),
    )


def coverage_groups(mapped: DataFrame) -> DataFrame:
    """Mapped lines that form diagnosis groups: encounter and coverage both known."""
    return mapped.filter(F.col("encounter_id").isNotNull() & F.col("coverage_id").isNotNull())


def diagnosis_slot_lists(mapped: DataFrame) -> DataFrame:
    """(encounter_id, coverage_id) -> first 25 (ICD code, POA) in claim order."""
    fields = [F.col("icd_code").alias("code"), F.col("poa")]
    return first_n_lists(coverage_groups(mapped), ["encounter_id", "coverage_id"], "claim_order",
                         fields, DIAGNOSIS_SLOTS, "diagnoses")


def diagnosis_whole_lists(mapped: DataFrame) -> DataFrame:
    """(encounter_id, coverage_id) -> every (ICD code, POA) in claim order."""
    fields = [F.col("icd_code").alias("code"), F.col("poa")]
    return whole_lists(coverage_groups(mapped), ["encounter_id", "coverage_id"], "claim_order",
                       fields, "diagnoses")


def with_reason_icd(encounters: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``reason_icd``: the encounter's reason translated, empty text when unmapped."""
    lookup = crosswalk.select(
        F.col("snomed_code").alias("_reason_key"), F.col("icd_code").alias("_reason_icd"))
    joined = encounters.join(lookup, encounters["reason_code"] == lookup["_reason_key"], "left")
    return joined.withColumn("reason_icd", F.coalesce(F.col("_reason_icd"), F.lit(""))).drop(
        "_reason_key", "_reason_icd")
