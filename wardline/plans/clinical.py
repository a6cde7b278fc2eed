"""Procedure and diagnosis steps of the extract, each runnable on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import codes
from wardline.functions.draws import DEFAULT_SEED
from wardline.operators import diagnoses, encounters, procedures
from wardline.plans import sql_text as q
from wardline.plans.records import coverage_codes
from wardline.operators.enrich import with_payer
from wardline.sources.lookups import crosswalk_lookup, registry_lookup
from wardline.sources.tables import read_table


def _inpatient(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounters.of_class(read_table(spark, source_dir, "encounters"))


def _dated_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    admitted = procedures.admissions(_inpatient(spark, source_dir))
    return procedures.dated_procedures(read_table(spark, source_dir, "procedures"), admitted)


def procedure_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each procedure of an inpatient encounter with its date and days from admission."""
    return _dated_procedures(spark, source_dir).select("proc_order", "encounter_id", "proc_date", "proc_days")


_ADMISSIONS = f"""adm AS (
  SELECT encounter_id, {q.utc_date('start_ts')} AS admit FROM (
    SELECT encounter_id, start_ts, row_number() OVER (PARTITION BY encounter_id ORDER BY src_order) AS rn
    FROM encounters WHERE {q.INPATIENT} AND encounter_id IS NOT NULL) WHERE rn = 1)"""

_DATED = f"""dated AS (
  SELECT p.src_order AS proc_order, p.encounter_id, p.code,
    strftime({q.utc_date('p.start_ts')}, '%Y%m%d') AS proc_date,
    CAST(date_diff('day', a.admit, {q.utc_date('p.start_ts')}) AS INTEGER) AS proc_days
  FROM procedures p JOIN adm a ON p.encounter_id = a.encounter_id)"""

PROCEDURE_DAYS_SQL = f"""
WITH {_ADMISSIONS}, {_DATED}
SELECT proc_order, encounter_id, proc_date, proc_days FROM dated
"""


def procedure_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inpatient encounter's whole procedure list in export order."""
    lists = procedures.procedure_whole_lists(_dated_procedures(spark, source_dir))
    return lists.select("encounter_id", "procedures", F.size("procedures").alias("n_procedures"))


PROCEDURE_LISTS_SQL = f"""
WITH {_ADMISSIONS}, {_DATED}
SELECT encounter_id,
  list({{'code': code, 'proc_date': proc_date, 'proc_days': proc_days}} ORDER BY proc_order) AS procedures,
  CAST(count(*) AS INTEGER) AS n_procedures
FROM dated GROUP BY encounter_id
"""


def delivery_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery DRG and MDC of every distinct inpatient encounter id."""
    ids = _inpatient(spark, source_dir).filter(F.col("encounter_id").isNotNull()).select(
        "encounter_id").distinct()
    procs = read_table(spark, source_dir, "procedures").join(ids, "encounter_id", "left_semi")
    drgs = procedures.delivery_drgs(procs)
    return ids.join(drgs, "encounter_id", "left").select(
        "encounter_id", F.col("msdrg").alias("MSDRG"), F.col("mdc").alias("MDC"))


DELIVERY_DRG_SQL = f"""
WITH ids AS (SELECT DISTINCT encounter_id FROM encounters WHERE {q.INPATIENT} AND encounter_id IS NOT NULL),
f AS (
  SELECT i.encounter_id,
    coalesce(bool_or(p.code = '11466000'), false) AS d788,
    coalesce(bool_or(p.code = '85548006'), false) AS d768,
    coalesce(bool_or(p.code = '66348005'), false) AS d807
  FROM ids i LEFT JOIN procedures p ON p.encounter_id = i.encounter_id GROUP BY i.encounter_id)
SELECT encounter_id,
  CASE WHEN d788 THEN '788' WHEN d768 THEN '768' WHEN d807 THEN '807' END AS MSDRG,
  CASE WHEN d788 OR d768 OR d807 THEN '14' END AS MDC
FROM f
"""


def drg_whitelist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery DRG per inpatient encounter id with non-delivery values blanked."""
    drgs = delivery_drg(spark, source_dir)
    return drgs.select("encounter_id", codes.drg_whitelist(F.col("MSDRG")).alias("MSDRG"))


DRG_WHITELIST_SQL = f"""
WITH ids AS (SELECT DISTINCT encounter_id FROM encounters WHERE {q.INPATIENT} AND encounter_id IS NOT NULL),
f AS (
  SELECT i.encounter_id,
    coalesce(bool_or(p.code = '11466000'), false) AS d788,
    coalesce(bool_or(p.code = '85548006'), false) AS d768,
    coalesce(bool_or(p.code = '66348005'), false) AS d807
  FROM ids i LEFT JOIN procedures p ON p.encounter_id = i.encounter_id GROUP BY i.encounter_id)
SELECT encounter_id, CASE WHEN d788 THEN '788' WHEN d768 THEN '768' WHEN d807 THEN '807' ELSE '' END AS MSDRG
FROM f
"""


def crosswalk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The concept-to-ICD lookup: trimmed keys, latest duplicate wins."""
    return crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk"))


CROSSWALK_LOAD_SQL = f"WITH {q.CROSSWALK} SELECT snomed_code, icd_code FROM cw"


def registry_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facility-name to state-id lookup: trimmed names, latest duplicate wins."""
    return registry_lookup(read_table(spark, source_dir, "hospital_registry"))


REGISTRY_LOAD_SQL = f"WITH {q.REGISTRY} SELECT name, hcai_id FROM reg"


def _mapped(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnoses.mapped_claim_lines(read_table(spark, source_dir, "claims"),
                                        crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk")))


def mapped_claim_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines translated to ICD-10; unmapped lines dropped."""
    return _mapped(spark, source_dir)


MAPPED_CLAIM_DIAGNOSES_SQL = f"""
WITH {q.CROSSWALK}
SELECT c.src_order AS claim_order, c.encounter_id, c.coverage_id, cw.icd_code, c.present_on_admission AS poa
FROM claims c JOIN cw ON c.diagnosis_code = cw.snomed_code WHERE cw.icd_code <> ''
"""


def encounter_reason_icd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inpatient row's reason code translated to ICD-10 (empty when unmapped)."""
    crosswalk = crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk"))
    enc = _inpatient(spark, source_dir).select("src_order", "reason_code")
    return diagnoses.with_reason_icd(enc, crosswalk).select("src_order", "reason_code", "reason_icd")


ENCOUNTER_REASON_ICD_SQL = f"""
WITH {q.CROSSWALK}
SELECT e.src_order, e.reason_code, coalesce(cw.icd_code, '') AS reason_icd
FROM encounters e LEFT JOIN cw ON e.reason_code = cw.snomed_code WHERE e.{q.INPATIENT}
"""


def _inpatient_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped claim lines of inpatient encounters: the others go before anything is grouped."""
    return _mapped(spark, source_dir).join(_inpatient(spark, source_dir).select("encounter_id"), "encounter_id", "left_semi")


def diagnosis_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per inpatient row and diagnosis group: principal and 24 further diagnoses."""
    crosswalk = crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk"))
    enc = diagnoses.with_reason_icd(_inpatient(spark, source_dir).select(
        "src_order", "encounter_id", "reason_code"), crosswalk)
    groups = diagnoses.diagnosis_slot_lists(_inpatient_lines(spark, source_dir))
    covs = read_table(spark, source_dir, "coverages").groupBy("coverage_id").agg(
        F.first("coverage_type").alias("coverage_type"), F.lit(True).alias("has_coverage"))
    rows = enc.join(groups, "encounter_id", "left").join(covs, "coverage_id", "left")
    first = F.get(F.col("diagnoses"), 0)
    slots = []
    for i in range(1, 25):
        item = F.get(F.col("diagnoses"), i)
        slots += [item.getField("code").alias(f"odiag{i}"), item.getField("poa").alias(f"opoa{i}")]
    return rows.select(
        "src_order", "coverage_id",
        F.when(F.col("has_coverage"), codes.coverage_type_code(F.col("coverage_type"))).alias("pay_type"),
        F.coalesce(first.getField("code"), F.col("reason_icd")).alias("diag_p"),
        first.getField("poa").alias("poa_p"),
        *slots,
    )


_SLOT_COLUMNS = ",\n  ".join(f"d.codes[{i + 1}] AS odiag{i}, d.poas[{i + 1}] AS opoa{i}" for i in range(1, 25))

DIAGNOSIS_SLOTS_SQL = f"""
WITH {q.CROSSWALK},
d AS (
  SELECT c.encounter_id, c.coverage_id,
    list(cw.icd_code ORDER BY c.src_order) AS codes,
    list(c.present_on_admission ORDER BY c.src_order) AS poas
  FROM claims c JOIN cw ON c.diagnosis_code = cw.snomed_code
  WHERE cw.icd_code <> '' AND c.encounter_id IS NOT NULL AND c.coverage_id IS NOT NULL
  GROUP BY c.encounter_id, c.coverage_id),
cov AS (SELECT coverage_id, any_value(coverage_type) AS coverage_type FROM coverages GROUP BY coverage_id)
SELECT e.src_order, d.coverage_id,
  CASE WHEN cov.coverage_id IS NOT NULL THEN {q.coverage_type('cov.coverage_type')} END AS pay_type,
  coalesce(d.codes[1], r.icd_code, '') AS diag_p, d.poas[1] AS poa_p,
  {_SLOT_COLUMNS}
FROM encounters e
LEFT JOIN cw r ON e.reason_code = r.snomed_code
LEFT JOIN d ON d.encounter_id = e.encounter_id
LEFT JOIN cov ON cov.coverage_id = d.coverage_id
WHERE e.{q.INPATIENT}
"""


def verbose_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole procedure and diagnosis lists of every inpatient row and group, as ';'-joined text."""
    enc = _inpatient(spark, source_dir).select("src_order", "encounter_id")
    dx = diagnoses.diagnosis_whole_lists(_inpatient_lines(spark, source_dir))
    px = procedures.procedure_whole_lists(_dated_procedures(spark, source_dir))

    def joined(array: str, part: str):
        return F.array_join(F.transform(F.col(array), lambda e: F.coalesce(e[part], F.lit(""))), ";")

    rows = enc.join(dx, "encounter_id", "left").join(px, "encounter_id", "left")
    return rows.select(
        "src_order", "coverage_id",
        joined("procedures", "code").alias("proc_codes"),
        joined("procedures", "proc_date").alias("proc_dates"),
        joined("diagnoses", "code").alias("diag_codes"),
        joined("diagnoses", "poa").alias("poa_codes"),
    )


VERBOSE_CODE_LISTS_SQL = f"""
WITH {q.CROSSWALK}, {_ADMISSIONS}, {_DATED},
d AS (
  SELECT c.encounter_id, c.coverage_id,
    string_agg(cw.icd_code, ';' ORDER BY c.src_order) AS diag_codes,
    string_agg(coalesce(c.present_on_admission, ''), ';' ORDER BY c.src_order) AS poa_codes
  FROM claims c JOIN cw ON c.diagnosis_code = cw.snomed_code
  WHERE cw.icd_code <> '' AND c.encounter_id IS NOT NULL AND c.coverage_id IS NOT NULL
  GROUP BY c.encounter_id, c.coverage_id),
p AS (
  SELECT encounter_id, string_agg(coalesce(code, ''), ';' ORDER BY proc_order) AS proc_codes,
    string_agg(proc_date, ';' ORDER BY proc_order) AS proc_dates
  FROM dated GROUP BY encounter_id)
SELECT e.src_order, d.coverage_id, p.proc_codes, p.proc_dates, d.diag_codes, d.poa_codes
FROM encounters e
LEFT JOIN d ON d.encounter_id = e.encounter_id
LEFT JOIN p ON p.encounter_id = e.encounter_id
WHERE e.{q.INPATIENT}
"""


def procedure_recode(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every procedure row with its device concept recoded by a seeded weighted draw."""
    procs = read_table(spark, source_dir, "procedures")
    return procs.select(
        F.col("src_order").alias("proc_order"),
        procedures.recode_devices(F.col("code"), seed, F.col("src_order")).alias("code"))


def coverage_plan_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer category, type of coverage and plan code per inpatient row and claim coverage."""
    enc = with_payer(_inpatient(spark, source_dir).select("src_order", "encounter_id", "payer_id"),
                     read_table(spark, source_dir, "payers"))
    groups = diagnoses.coverage_groups(_inpatient_lines(spark, source_dir)).select(
        "encounter_id", "coverage_id").distinct()
    covs = read_table(spark, source_dir, "coverages").groupBy("coverage_id").agg(
        F.first("coverage_type").alias("coverage_type"), F.lit(True).alias("has_coverage"))
    rows = enc.join(groups, "encounter_id", "left").join(covs, "coverage_id", "left")
    return rows.select(
        "src_order", "coverage_id", "pay_cat",
        *coverage_codes(F.col("pay_cat"), F.col("coverage_type"),
                        F.coalesce(F.col("has_coverage"), F.lit(False)), F.col("plan_code")))


COVERAGE_PLAN_OVERRIDES_SQL = f"""
WITH {q.CROSSWALK}, {q.GROUPS},
cov AS (SELECT coverage_id, any_value(coverage_type) AS coverage_type FROM coverages GROUP BY coverage_id),
r AS (
  SELECT e.src_order, g.coverage_id,
    {q.payer_category('y.name', 'y.ownership', '02')} AS pay_cat,
    CASE WHEN cov.coverage_id IS NOT NULL THEN {q.coverage_type('cov.coverage_type')} END AS raw_type,
    CASE WHEN y.payer_id IS NULL THEN '0000' ELSE {q.plan_code('y.name')} END AS plan
  FROM encounters e
  LEFT JOIN payers y ON e.payer_id = y.payer_id
  LEFT JOIN grp g ON g.encounter_id = e.encounter_id
  LEFT JOIN cov ON cov.coverage_id = g.coverage_id
  WHERE e.{q.INPATIENT}),
t AS (SELECT *, CASE WHEN pay_cat IN ('07', '08', '09') THEN '0' ELSE raw_type END AS pay_type FROM r)
SELECT src_order, coverage_id, pay_cat, pay_type,
  CASE WHEN pay_type IN ('0', '2', '3') THEN '0000' ELSE plan END AS pay_plan
FROM t
"""
