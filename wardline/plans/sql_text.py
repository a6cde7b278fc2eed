"""Shared pieces of the DuckDB statements that state what each job returns.

The statements run over views named after the source tables; they are the
independent definition the Spark jobs are tested against.
"""

from __future__ import annotations

from wardline.functions import codes


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def case_map(col: str, table: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in table.items())
    return f"(CASE {whens} ELSE '{default}' END)"


def race(col: str) -> str:
    return case_map(col, codes.RACE_CODES, codes.RACE_DEFAULT)


def ethnicity(col: str) -> str:
    return case_map(col, codes.ETHNICITY_CODES, codes.ETHNICITY_DEFAULT)


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def payer_category(name: str, ownership: str, other_government: str) -> str:
    return (f"(CASE WHEN {ownership} = 'GOVERNMENT' THEN "
            f"CASE WHEN lower({name}) IN ('medicare', 'dual eligible') THEN '01' "
            f"WHEN lower({name}) IN ('medi-cal', 'medical') THEN '02' ELSE '{other_government}' END "
            f"WHEN {ownership} = 'PRIVATE' THEN '03' WHEN {ownership} = 'NO_INSURANCE' THEN '08' "
            f"ELSE '09' END)")


def plan_code(name: str) -> str:
    return case_map(name, codes.PLAN_CODES, codes.PLAN_DEFAULT)


def coverage_type(col: str) -> str:
    return case_map(col, codes.COVERAGE_TYPE_CODES, codes.COVERAGE_TYPE_DEFAULT)


def years_between(b: str, a: str) -> str:
    y = f"(year({a}) - year({b}))"
    return (f"CAST(CASE WHEN {a} >= {b} THEN {y} - CASE WHEN {b} + to_months(12 * {y}) > {a} "
            f"THEN 1 ELSE 0 END WHEN {a} < {b} THEN {y} + CASE WHEN {b} + to_months(12 * {y}) < {a} "
            f"THEN 1 ELSE 0 END END AS INTEGER)")


def charge(col: str) -> str:
    v = f"TRY_CAST(split_part({col}, '.', 1) AS BIGINT)"
    return f"(CASE WHEN {v} > {codes.CHARGE_CAP} THEN {codes.CHARGE_CAP} ELSE {v} END)"


def county(col: str) -> str:
    name = f"replace({col}, ' County', '')"
    listed = f"list_position([{quoted(codes.CALIFORNIA_COUNTIES)}], {name})"
    return (f"(CASE WHEN {col} IS NULL THEN NULL WHEN {name} = 'Invalid' THEN '-' "
            f"WHEN {listed} IS NOT NULL THEN lpad(CAST({listed} AS VARCHAR), 2, '0') ELSE '00' END)")


# Latest row per trimmed key of the crosswalk and the registry.
CROSSWALK = """cw AS (
  SELECT snomed_code, icd_code FROM (
    SELECT ltrim(snomed_code) AS snomed_code, ltrim(icd_code) AS icd_code,
           row_number() OVER (PARTITION BY ltrim(snomed_code) ORDER BY src_order DESC) AS rn
    FROM code_crosswalk) WHERE rn = 1)"""

REGISTRY = """reg AS (
  SELECT name, hcai_id FROM (
    SELECT ltrim(name) AS name, ltrim(hcai_id) AS hcai_id,
           row_number() OVER (PARTITION BY ltrim(name) ORDER BY src_order DESC) AS rn
    FROM hospital_registry) WHERE rn = 1)"""

INPATIENT = "encounter_class = 'inpatient'"

LANGUAGE_ROWS = """lang AS (
  SELECT src_order AS obs_order, encounter_id, value AS language
  FROM observations WHERE description = 'Preferred language')"""

# Distinct (encounter, coverage) groups of mapped claim lines; needs CROSSWALK.
GROUPS = """grp AS (
  SELECT DISTINCT c.encounter_id, c.coverage_id
  FROM claims c JOIN cw ON c.diagnosis_code = cw.snomed_code
  WHERE cw.icd_code <> '' AND c.coverage_id IS NOT NULL AND c.encounter_id IS NOT NULL)"""

# Discharge records' keys in export order; needs CROSSWALK, LANGUAGE_ROWS, GROUPS.
RECORDS = """rec AS (
  SELECT e.src_order, e.encounter_id, e.stop_ts, p.patient_id, p.src_order AS patient_order, p.ssn,
         l.obs_order, g.coverage_id
  FROM encounters e
  JOIN patients p ON e.patient_id = p.patient_id
  LEFT JOIN lang l ON l.encounter_id = e.encounter_id
  LEFT JOIN grp g ON g.encounter_id = e.encounter_id
  LEFT JOIN (SELECT coverage_id FROM coverages) cv ON cv.coverage_id = g.coverage_id
  WHERE e.encounter_class = 'inpatient')"""

# Current version of every encounter id.
CURRENT = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY exported_at DESC, src_order DESC) AS rn
    FROM encounters) WHERE rn = 1)"""
