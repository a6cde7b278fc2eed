"""Selection and enrichment steps of the extract, each runnable on its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.functions.draws import DEFAULT_SEED
from wardline.operators import cities, encounters, enrich, patients
from wardline.operators.pairing import matched_controls
from wardline.plans import sql_text as q
from wardline.sources.lookups import city_lookup, registry_lookup
from wardline.sources.tables import read_table

# Study parameters of the contraception (LARC) study.
STUDY_AS_OF = dt.date(2024, 12, 31)
STUDY_SEX, STUDY_STATE, STUDY_MIN_AGE, STUDY_MAX_AGE = "F", "California", 15, 50
STUDY_ENCOUNTER_CLASS = encounters.EMERGENCY
DEFAULT_YEARS = (2015, 2020)


def patient_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patient's demographic fields in layout codes."""
    demo = patients.demographics(read_table(spark, source_dir, "patients"))
    return demo.select("patient_id", "bthdate", "race1", "ethncty", "patcnty", "ssn", "rln",
                       "abstrec", "patzip", "sex", "street", "city", "state")


PATIENT_DEMOGRAPHICS_SQL = f"""
SELECT patient_id, strftime(birth_date, '%m%d%Y') AS bthdate, {q.race('race')} AS race1,
  {q.ethnicity('ethnicity')} AS ethncty, {q.county('county')} AS patcnty,
  replace(coalesce(ssn, '000000001'), '-', '') AS ssn, replace(coalesce(ssn, '000000001'), '-', '') AS rln,
  coalesce(ssn, '000000001') AS abstrec, coalesce(zip, 'XXXXX') AS patzip, sex, street, city, state
FROM patients
"""


def sex_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patient's sex as the layout's M, F or U."""
    return read_table(spark, source_dir, "patients").select(
        "patient_id", codes.sex_code(F.col("sex")).alias("sex_code"))


SEX_CODE_SQL = """
SELECT patient_id, CASE WHEN sex IN ('M', 'F') THEN sex ELSE 'U' END AS sex_code FROM patients
"""


def encounter_class_filter(spark: SparkSession, source_dir: str,
                           encounter_class: str | None = encounters.INPATIENT) -> DataFrame:
    """Encounter rows of one class (exact match), inpatient by default."""
    enc = encounters.of_class(read_table(spark, source_dir, "encounters"), encounter_class)
    return enc.select("src_order", "encounter_id", "encounter_class")


ENCOUNTER_CLASS_FILTER_SQL = f"""
SELECT src_order, encounter_id, encounter_class FROM encounters WHERE {q.INPATIENT}
"""


def discharge_year_filter(spark: SparkSession, source_dir: str,
                          years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Inpatient rows discharged within an inclusive range of UTC years."""
    enc = encounters.of_class(read_table(spark, source_dir, "encounters"))
    kept = encounters.discharged_in_years(enc, *years)
    return kept.select("src_order", "encounter_id", F.year(F.to_date("stop_ts")).alias("dsch_yr"))


DISCHARGE_YEAR_FILTER_SQL = f"""
SELECT src_order, encounter_id, CAST(year(timezone('UTC', stop_ts)) AS INTEGER) AS dsch_yr
FROM encounters
WHERE {q.INPATIENT} AND stop_ts >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
  AND stop_ts < TIMESTAMPTZ '2021-01-01 00:00:00+00'
"""


def preferred_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preferred-language observation rows: obs_order, encounter_id, language."""
    return enrich.language_rows(read_table(spark, source_dir, "observations"))


PREFERRED_LANGUAGE_SQL = """
SELECT src_order AS obs_order, encounter_id, value AS language
FROM observations WHERE description = 'Preferred language'
"""


def cohort_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The study cohort by sex, age at the as-of date and state."""
    pats = read_table(spark, source_dir, "patients")
    chosen = patients.cohort(pats, sex=STUDY_SEX, min_age=STUDY_MIN_AGE, max_age=STUDY_MAX_AGE,
                             state=STUDY_STATE, as_of=STUDY_AS_OF)
    return chosen.select("patient_id")


COHORT_FILTER_SQL = f"""
SELECT patient_id FROM patients
WHERE sex = 'F' AND state = 'California'
  AND {q.years_between('birth_date', "DATE '2024-12-31'")} BETWEEN 15 AND 50
"""


def keep_rule_mothers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with at least one child by their attribute rows."""
    kept = patients.with_children(read_table(spark, source_dir, "patients"),
                                  read_table(spark, source_dir, "patient_attributes"))
    return kept.select("patient_id")


KEEP_RULE_MOTHERS_SQL = """
SELECT patient_id FROM patients
WHERE patient_id IN (SELECT patient_id FROM patient_attributes WHERE number_of_children >= 1)
"""


def cohort_sample(spark: SparkSession, source_dir: str, size: int = 100,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible sample of ``size`` patients."""
    return patients.sample(read_table(spark, source_dir, "patients"), size, seed).select("patient_id")


def larc_study_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emergency encounters of the study cohort: California women 15-50 with children."""
    pats = read_table(spark, source_dir, "patients")
    women = patients.cohort(pats, sex=STUDY_SEX, min_age=STUDY_MIN_AGE, max_age=STUDY_MAX_AGE,
                            state=STUDY_STATE, as_of=STUDY_AS_OF)
    mothers = patients.with_children(women, read_table(spark, source_dir, "patient_attributes"))
    enc = encounters.of_class(read_table(spark, source_dir, "encounters"), STUDY_ENCOUNTER_CLASS)
    return enc.join(mothers.select("patient_id"), "patient_id", "left_semi").select(
        "src_order", "encounter_id", "patient_id")


LARC_STUDY_ENCOUNTERS_SQL = f"""
SELECT src_order, encounter_id, patient_id FROM encounters
WHERE encounter_class = 'emergency' AND patient_id IN (
  SELECT patient_id FROM patients
  WHERE sex = 'F' AND state = 'California'
    AND {q.years_between('birth_date', "DATE '2024-12-31'")} BETWEEN 15 AND 50
    AND patient_id IN (SELECT patient_id FROM patient_attributes WHERE number_of_children >= 1))
"""


def study_matched_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Women of the study who received a device, each with one of like county and age who did not."""
    women = patients.cohort(read_table(spark, source_dir, "patients"), sex=STUDY_SEX, min_age=STUDY_MIN_AGE,
                            max_age=STUDY_MAX_AGE, state=STUDY_STATE, as_of=STUDY_AS_OF)
    mothers = patients.with_children(women, read_table(spark, source_dir, "patient_attributes")).select(
        "patient_id", "county",
        F.floor((dates.completed_years(F.col("birth_date"), F.lit(STUDY_AS_OF)) + 1) / 5).cast("int").alias("age_band"))
    devices = read_table(spark, source_dir, "procedures").filter(
        F.col("code").isin(*codes.DEVICE_CONCEPTS)).select("patient_id").distinct()
    return matched_controls(mothers.join(devices, "patient_id", "left_semi"), mothers.join(devices, "patient_id", "left_anti"),
                            ["county", "age_band"], "patient_id")


STUDY_MATCHED_CONTROLS_SQL = f"""
WITH women AS (
  SELECT patient_id, county, CAST(({q.years_between('birth_date', "DATE '2024-12-31'")} + 1) // 5 AS INTEGER) AS age_band,
    patient_id IN (SELECT patient_id FROM procedures
                   WHERE code IN ('65200003', '169553002') AND patient_id IS NOT NULL) AS device
  FROM patients
  WHERE sex = 'F' AND state = 'California'
    AND {q.years_between('birth_date', "DATE '2024-12-31'")} BETWEEN 15 AND 50
    AND patient_id IN (SELECT patient_id FROM patient_attributes WHERE number_of_children >= 1)),
placed AS (SELECT *, row_number() OVER (PARTITION BY county, age_band, device ORDER BY patient_id) AS place FROM women)
SELECT a.patient_id AS case_id, a.county, a.age_band, b.patient_id AS control_id
FROM (FROM placed WHERE device) a LEFT JOIN (FROM placed WHERE NOT device) b
  ON a.county IS NOT DISTINCT FROM b.county AND a.age_band = b.age_band AND a.place = b.place
"""


def facility_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """State facility ids and hospital ZIP of every inpatient encounter row."""
    src = {t: read_table(spark, source_dir, t) for t in
           ("encounters", "organizations", "hospital_registry")}
    facilities = enrich.facility_ids(src["organizations"], registry_lookup(src["hospital_registry"]))
    enc = encounters.of_class(src["encounters"]).select("src_order", "organization_id")
    return enrich.with_facility(enc, facilities).select("src_order", "oshpd_id", "oshpd_id9", "hplzip")


FACILITY_IDS_SQL = f"""
WITH {q.REGISTRY}
SELECT e.src_order, right(coalesce(r.hcai_id, ''), 6) AS oshpd_id,
  right(coalesce(r.hcai_id, ''), 9) AS oshpd_id9, substr(o.zip, 1, 5) AS hplzip
FROM encounters e
LEFT JOIN organizations o ON e.organization_id = o.organization_id
LEFT JOIN reg r ON r.name = o.name
WHERE e.{q.INPATIENT}
"""


def city_county_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """County code of every patient's and organization's city.

    Unknown cities fall to Los Angeles county.
    """
    pats = read_table(spark, source_dir, "patients")
    orgs = read_table(spark, source_dir, "organizations")
    table = city_lookup(read_table(spark, source_dir, "city_county"))
    rows = pats.select(F.lit("patients").alias("source"), F.col("patient_id").alias("id"), "city").unionByName(
        orgs.select(F.lit("organizations").alias("source"), F.col("organization_id").alias("id"), "city"))
    return enrich.with_city_county(rows, "city", "county_code", table)


def hospital_county_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """County code of every organization's city; null without a city."""
    orgs = read_table(spark, source_dir, "organizations").select("organization_id", "city")
    table = city_lookup(read_table(spark, source_dir, "city_county"))
    return enrich.with_city_county(orgs, "city", "hplcnty", table).select("organization_id", "hplcnty")


HOSPITAL_COUNTY_CODES_SQL = f"""
WITH place AS (SELECT upper(city) AS city, replace(arg_max(county, src_order), ' County', '') AS county
               FROM city_county GROUP BY 1)
SELECT o.organization_id, CASE WHEN o.city IS NOT NULL THEN {q.county("coalesce(p.county, 'Los Angeles')")} END AS hplcnty
FROM organizations o LEFT JOIN place p ON upper(o.city) = p.city
"""


def misspelled_city_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every city text of patients and organizations with the city of the authoritative table that it means."""
    texts = read_table(spark, source_dir, "patients").select("city").unionByName(
        read_table(spark, source_dir, "organizations").select("city"))
    return cities.nearest_cities(texts, read_table(spark, source_dir, "city_county"))


def payer_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer category under both layout rules and plan code per inpatient row."""
    enc = encounters.of_class(read_table(spark, source_dir, "encounters")).select("src_order", "payer_id")
    joined = enrich.with_payer(enc, read_table(spark, source_dir, "payers"))
    return joined.select("src_order", "pay_cat", "pay_cat_ip", "plan_code")


PAYER_ENRICHMENT_SQL = f"""
SELECT e.src_order, {q.payer_category('y.name', 'y.ownership', '02')} AS pay_cat,
  {q.payer_category('y.name', 'y.ownership', '06')} AS pay_cat_ip,
  CASE WHEN y.payer_id IS NULL THEN '0000' ELSE {q.plan_code('y.name')} END AS plan_code
FROM encounters e LEFT JOIN payers y ON e.payer_id = y.payer_id
WHERE e.{q.INPATIENT}
"""


def language_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inpatient row with each of its language rows (nulls when none)."""
    enc = encounters.of_class(read_table(spark, source_dir, "encounters")).select("src_order", "encounter_id")
    langs = enrich.language_rows(read_table(spark, source_dir, "observations"))
    return enrich.with_languages(enc, langs).select("src_order", "obs_order", "language")


LANGUAGE_FANOUT_SQL = f"""
WITH {q.LANGUAGE_ROWS}
SELECT e.src_order, l.obs_order, l.language
FROM encounters e LEFT JOIN lang l ON l.encounter_id = e.encounter_id
WHERE e.{q.INPATIENT}
"""


def patient_encounter_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter rows paired with their known patient."""
    enc = read_table(spark, source_dir, "encounters").select("src_order", "encounter_id", "patient_id")
    pats = read_table(spark, source_dir, "patients").select(
        "patient_id", F.col("src_order").alias("patient_order"))
    return enc.join(pats, "patient_id").select("src_order", "encounter_id", "patient_id", "patient_order")


PATIENT_ENCOUNTER_JOIN_SQL = """
SELECT e.src_order, e.encounter_id, e.patient_id, p.src_order AS patient_order
FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
"""
