"""Derived and drawn fields of the records, and their numbering, each runnable on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.functions.draws import DEFAULT_SEED
from wardline.operators import encounters, enrich
from wardline.operators.donors import draw_donors
from wardline.operators.layouts import PDD_FIELDS, conform
from wardline.plans import records
from wardline.plans import sql_text as q
from wardline.sources.tables import Sources, read_table


def _inpatient(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounters.of_class(read_table(spark, source_dir, "encounters"))


def admission_fields(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Type of admission, point of origin and route per inpatient row, drawn reproducibly."""
    return records.admission_draws(_inpatient(spark, source_dir), seed).select(
        "src_order", "admtype_ns", "srcpo_ns", "srcroute_ns")


def disposition_draw(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Disposition code per inpatient row, uniform over the allowed codes."""
    return records.admission_draws(_inpatient(spark, source_dir), seed).select("src_order", "disp")


def dnr_flag(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Do-not-resuscitate flag per inpatient row, Y or N with equal chance."""
    return records.admission_draws(_inpatient(spark, source_dir), seed).select("src_order", "dnr")


def language_imputation(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Preferred language per inpatient row and language row, missing ones drawn, with codes."""
    enc = _inpatient(spark, source_dir).select("src_order", "encounter_id")
    rows = enrich.with_languages(enc, enrich.language_rows(read_table(spark, source_dir, "observations")))
    return enrich.with_language_codes(rows, seed).select("src_order", "obs_order", "pls_wrtin", "pls_abbr")


def language_donors(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """For each inpatient row without a stated language, that of a random patient of like county, ethnicity and race."""
    details = ["county", "ethnicity", "race"]
    people = read_table(spark, source_dir, "patients").select("patient_id", *details)
    stated = read_table(spark, source_dir, "observations").filter(
        (F.col("description") == codes.LANGUAGE_OBSERVATION) & (F.col("value") != "")).select(
        F.col("src_order").alias("donor_order"), "encounter_id", "patient_id", F.col("value").alias("language"))
    donors = stated.join(people, "patient_id")
    missing = _inpatient(spark, source_dir).select("src_order", "encounter_id", "patient_id").join(people, "patient_id").join(
        donors.select("encounter_id"), "encounter_id", "left_anti")
    return draw_donors(missing, donors, details, "src_order", "donor_order", "language", seed)


def admission_discharge_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission and discharge date texts and calendar parts per inpatient row."""
    enc = _inpatient(spark, source_dir)
    return enc.select("src_order", *records.date_parts(F.col("start_ts"), F.col("stop_ts"))).select(
        "src_order", "admtdate", "admtdate_ip", "admtday", "admtmth", "qtr_adm", "admtyr",
        "dschdate", "dschdate_ip", "mth_dsch", "qtr_dsch", "dsch_yr")


_A, _D = q.utc_date("e.start_ts"), q.utc_date("e.stop_ts")

ADMISSION_DISCHARGE_DATES_SQL = f"""
SELECT e.src_order, strftime({_A}, '%m%d%Y') AS admtdate, strftime({_A}, '%Y%m%d') AS admtdate_ip,
  CAST(dayofweek({_A}) AS INTEGER) + CASE WHEN dayofweek({_A}) = 6 THEN -6 ELSE 1 END AS admtday,
  CAST(month({_A}) AS INTEGER) AS admtmth, CAST(quarter({_A}) AS INTEGER) AS qtr_adm,
  CAST(year({_A}) AS INTEGER) AS admtyr,
  strftime({_D}, '%m%d%Y') AS dschdate, strftime({_D}, '%Y%m%d') AS dschdate_ip,
  CAST(month({_D}) AS INTEGER) AS mth_dsch, CAST(quarter({_D}) AS INTEGER) AS qtr_dsch,
  CAST(year({_D}) AS INTEGER) AS dsch_yr
FROM encounters e WHERE e.{q.INPATIENT}
"""


def ages_and_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ages, age bands, stay and adjusted stay per inpatient row with a known patient."""
    enc = _inpatient(spark, source_dir).select("src_order", "patient_id", "start_ts", "stop_ts")
    pats = read_table(spark, source_dir, "patients").select("patient_id", "birth_date")
    joined = enc.join(pats, "patient_id")
    return joined.select("src_order", *records.ages_and_stays(
        F.col("birth_date"), F.col("start_ts"), F.col("stop_ts")))


def _days(b: str, a: str) -> str:
    return f"CAST(date_diff('day', {b}, {a}) AS INTEGER)"


def _agedays(b: str, a: str) -> str:
    d = _days(b, a)
    return f"(CASE WHEN {d} < 366 THEN greatest({d}, 1) ELSE 0 END)"


def _band(years: str, width: int) -> str:
    return f"(CASE WHEN {years} IS NOT NULL THEN printf('%02d', CAST(floor(({years} + 1) / {width}) AS INTEGER)) END)"


_YA, _YD = q.years_between("p.birth_date", _A), q.years_between("p.birth_date", _D)

AGES_AND_STAYS_SQL = f"""
SELECT e.src_order, {_agedays('p.birth_date', _A)} AS agdyadm, {_agedays('p.birth_date', _D)} AS agdydsch,
  {_YA} AS agyradm, {_YD} AS agyrdsch, {_band(_YA, 5)} AS agecatadm, {_band(_YD, 5)} AS agecatdsch,
  {_band(_YD, 10)} AS agecatdsch10, {_days(_A, _D)} AS los,
  CASE WHEN {_days(_A, _D)} < 1 THEN 1 ELSE {_days(_A, _D)} END AS los_adj
FROM encounters e JOIN patients p ON e.patient_id = p.patient_id WHERE e.{q.INPATIENT}
"""


def record_numbering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge records' keys numbered 1..n in export order."""
    src = Sources.load(spark, source_dir)
    grain = records.record_grain(src, records.ExtractOptions())
    numbered = records.number_records(grain)
    return numbered.select("counter", "data_id", "src_order", "obs_order", "coverage_id")


_ORDER = "patient_order, src_order, obs_order NULLS FIRST, coverage_id NULLS FIRST"

RECORD_NUMBERING_SQL = f"""
WITH {q.CROSSWALK}, {q.LANGUAGE_ROWS}, {q.GROUPS}, {q.RECORDS},
n AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS counter FROM rec)
SELECT counter, 1000000000 + counter AS data_id, src_order, obs_order, coverage_id FROM n
"""


def patient_numbering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running patient number of every discharge record."""
    src = Sources.load(spark, source_dir)
    grain = records.record_grain(src, records.ExtractOptions())
    numbered = records.number_records(grain)
    numbers = records.patient_numbers(records.selected_encounters(src, records.ExtractOptions()), src.patients)
    return numbered.join(numbers, "patient_id").select(
        "counter", "patient_id", "pat_id")


PATIENT_NUMBERING_SQL = f"""
WITH {q.CROSSWALK}, {q.LANGUAGE_ROWS}, {q.GROUPS}, {q.RECORDS},
n AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS counter,
        replace(coalesce(ssn, '000000001'), '-', '') AS ssn_key FROM rec),
f AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY ssn_key ORDER BY counter) = 1 THEN 1 ELSE 0 END AS first FROM n)
SELECT counter, patient_id,
  100000000000 + sum(first) OVER (ORDER BY counter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pat_id
FROM f
"""


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows after each stage of the extract, exposing losses and fan-out."""
    src = Sources.load(spark, source_dir)
    opts = records.ExtractOptions()
    inpatient = records.selected_encounters(src, opts).select("encounter_id", "patient_id")
    pats = src.patients.select("patient_id")
    with_patient = inpatient.join(pats, "patient_id")
    with_language = enrich.with_languages(with_patient, enrich.language_rows(src.observations))
    full = records.record_grain(src, opts)

    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    parts = [count("patients", src.patients), count("inpatient", inpatient),
             count("with_patient", with_patient), count("with_language", with_language),
             count("records", full)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


STAGE_ROW_COUNTS_SQL = f"""
WITH {q.CROSSWALK}, {q.LANGUAGE_ROWS}, {q.GROUPS}, {q.RECORDS}
SELECT 'patients' AS stage, count(*) AS rows FROM patients
UNION ALL SELECT 'inpatient', count(*) FROM encounters WHERE {q.INPATIENT}
UNION ALL SELECT 'with_patient', count(*) FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
  WHERE e.{q.INPATIENT}
UNION ALL SELECT 'with_language', count(*) FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
  LEFT JOIN lang l ON l.encounter_id = e.encounter_id WHERE e.{q.INPATIENT}
UNION ALL SELECT 'records', count(*) FROM rec
"""


def tolerant_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round trip of birth and admission dates through their layout texts and back.

    Every date is written as MMddyyyy and yyyyMMdd text and parsed again by
    the tolerant parser; ``round_trip_ok`` is true when both forms come back
    unchanged.
    """
    pats = read_table(spark, source_dir, "patients").select(
        F.lit("patients.birth_date").alias("field"), F.col("patient_id").alias("id"),
        F.col("birth_date").alias("value"))
    enc = read_table(spark, source_dir, "encounters").select(
        F.lit("encounters.start_ts").alias("field"), F.col("encounter_id").alias("id"),
        dates.utc_date(F.col("start_ts")).alias("value"))
    rows = pats.unionByName(enc)
    us = F.date_format("value", dates.MMDDYYYY)
    iso = F.date_format("value", dates.YYYYMMDD)
    parsed_us, parsed_iso = dates.parse_date_text(us), dates.parse_date_text(iso)
    return rows.select(
        "field", "id", "value", us.alias("text_mmddyyyy"), parsed_us.alias("parsed_mmddyyyy"),
        iso.alias("text_yyyymmdd"), parsed_iso.alias("parsed_yyyymmdd"),
        (F.coalesce(parsed_us == F.col("value"), F.col("value").isNull())
         & F.coalesce(parsed_iso == F.col("value"), F.col("value").isNull())).alias("round_trip_ok"))


def layout_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge records conformed to the 213-column PDD layout (long names)."""
    recs = records.discharge_records(Sources.load(spark, source_dir), records.ExtractOptions())
    return conform(recs, PDD_FIELDS, use_ids=False)


def output_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each PDD column with its output type and how many records fill it.

    Whole-number columns are integers, so they print without a decimal
    part; everything else is text; nulls are written empty.
    """
    recs = records.discharge_records(Sources.load(spark, source_dir), records.ExtractOptions())
    typed = conform(recs, PDD_FIELDS, use_ids=True)
    counts = typed.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(typed.columns)])
    stack = ", ".join(f"'{c}', '{t}', c{i}" for i, (c, t) in enumerate(typed.dtypes))
    return counts.selectExpr(f"stack({len(typed.columns)}, {stack}) AS (column, type, non_null)")
