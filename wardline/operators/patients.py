"""Patient-level steps: demographics, cohorts, samples and record linkage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.functions.draws import DEFAULT_SEED
from wardline.operators.numbering import number_rows


def demographics(patients: DataFrame) -> DataFrame:
    """Layout demographics of every patient.

    Birth date as MMddyyyy, race and ethnicity codes, county code, the SSN
    in its three reported forms, ZIP with its null sentinel; sex and address
    parts are copied.
    """
    ssn = F.col("ssn")
    return patients.select(
        "patient_id",
        F.col("src_order").alias("patient_order"),
        "birth_date",
        F.date_format("birth_date", dates.MMDDYYYY).alias("bthdate"),
        codes.race_code(F.col("race")).alias("race1"),
        codes.ethnicity_code(F.col("ethnicity")).alias("ethncty"),
        codes.county_code(F.col("county")).alias("patcnty"),
        codes.ssn_key(ssn).alias("ssn"),
        codes.ssn_key(ssn).alias("rln"),
        F.coalesce(ssn, F.lit(codes.SSN_NULL)).alias("abstrec"),
        F.coalesce(F.col("zip"), F.lit(codes.ZIP_NULL)).alias("patzip"),
        "sex",
        "street",
        "city",
        "state",
    )


def cohort(
    patients: DataFrame,
    sex: str | None = None,
    min_age: int | None = None,
    max_age: int | None = None,
    state: str | None = None,
    city: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Patients matching sex, inclusive age range at ``as_of``, state and city.

    Every given criterion must match exactly; a null value never matches.
    """
    cond: Column = F.lit(True)
    if sex is not None:
        cond = cond & (F.col("sex") == F.lit(sex))
    if state is not None:
        cond = cond & (F.col("state") == F.lit(state))
    if city is not None:
        cond = cond & (F.col("city") == F.lit(city))
    if min_age is not None or max_age is not None:
        at = F.lit(as_of or dt.date.today())
        age = dates.completed_years(F.col("birth_date"), at)
        if min_age is not None:
            cond = cond & (age >= min_age)
        if max_age is not None:
            cond = cond & (age <= max_age)
    return patients.filter(cond)


def with_children(patients: DataFrame, attributes: DataFrame, min_children: int = 1) -> DataFrame:
    """Patients with at least one attribute row reporting ``min_children`` or more children.

    The qualifying ids are de-duplicated (a partial aggregation) before the
    semi join, so a patient with many attribute rows costs one key.
    """
    qualifying = (
        attributes.filter(F.col("number_of_children") >= min_children)
        .select("patient_id")
        .distinct()
    )
    return patients.join(qualifying, "patient_id", "left_semi")


def sample(patients: DataFrame, size: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible sample of ``size`` patients, each equally likely.

    Patients are ranked by a seeded hash of their id; the first ``size``
    are taken.  The rank depends only on seed and id, so the sample is the
    same under any partitioning.  Only about as many rows as are wanted get sorted.
    """
    if size < 0:
        raise ValueError("sample size must not be negative")
    ranked = patients.select("patient_id", F.xxhash64(F.lit(seed), F.col("patient_id")).alias("_rank"))
    # ranks are spread evenly, so the lowest of them are found below a bound that nearly always holds enough
    total = patients.count()
    share = (size + 6 * size ** 0.5 + 20) / total if total else 1.0
    if share < 1:
        low = ranked.filter(F.col("_rank") < F.lit(int(share * 2**64) - 2**63))
        ranked = low if low.count() >= size else ranked
    chosen = number_rows(ranked, [F.col("_rank"), F.col("patient_id")], "_n").filter(F.col("_n") <= size)
    return patients.join(chosen.select("patient_id"), "patient_id", "left_semi")


def ssn_link_key(ssn: Column) -> Column:
    """SSN without hyphens; null stays null (a missing SSN links nothing)."""
    return F.translate(ssn, "-", "")


def shared_ssns(patients: DataFrame) -> DataFrame:
    """SSN keys held by two or more patients, with the first such patient."""
    keyed = patients.select(ssn_link_key(F.col("ssn")).alias("ssn_key"), "patient_id", "src_order")
    return (
        keyed.filter(F.col("ssn_key").isNotNull())
        .groupBy("ssn_key")
        .agg(
            F.count_distinct("patient_id").alias("n_patients"),
            F.min_by("patient_id", "src_order").alias("first_patient"),
        )
        .filter(F.col("n_patients") >= 2)
    )
