"""Checks around an extract: faulty encounters before it, changed records after a new export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.operators import diagnoses, encounters, enrich
from wardline.plans import sql_text as q
from wardline.session import work_dir
from wardline.sources.lookups import crosswalk_lookup
from wardline.sources.tables import read_table

QUARANTINE, SOUND = "quarantine", "sound"


def encounter_faults(inpatient: DataFrame, patients: DataFrame, organizations: DataFrame) -> DataFrame:
    """Add ``faults``: why an encounter's record would be dropped or incomplete, in a fixed order."""
    people = patients.select("patient_id", F.struct("birth_date", "county").alias("_patient"))
    hospitals = organizations.select("organization_id", F.struct("city", "zip").alias("_hospital"))
    joined = inpatient.join(people, "patient_id", "left").join(hospitals, "organization_id", "left")
    patient, hospital = F.col("_patient"), F.col("_hospital")
    whole = F.substring_index("total_cost", ".", 1)
    faults = {
        "unknown_patient": patient.isNull(),
        "no_birth_date": patient.isNotNull() & patient["birth_date"].isNull(),
        "no_county": patient.isNotNull() & patient["county"].isNull(),
        "no_discharge": F.col("stop_ts").isNull(),
        "negative_stay": dates.utc_date(F.col("stop_ts")) < dates.utc_date(F.col("start_ts")),
        "bad_charge": F.col("total_cost").isNull() | ~whole.rlike(r"\A-?[0-9]+\z"),
        "unknown_hospital": hospital.isNull(),
        "no_hospital_city": hospital.isNotNull() & hospital["city"].isNull(),
        "no_hospital_zip": hospital.isNotNull() & hospital["zip"].isNull(),
    }
    named = F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()])
    return joined.select(*inpatient.columns, F.array_compact(named).alias("faults"))


def discharge_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part the inpatient encounters into a quarantine table and a table of sound rows for the extract.

    Writes ``quarantine`` (rows and their faults) and ``sound`` (rows as they came) below ``out_dir`` and
    returns the faults of the quarantined rows.
    """
    root = out_dir or work_dir(spark, "validation")
    inpatient = encounters.of_class(read_table(spark, source_dir, "encounters"))
    checked = encounter_faults(inpatient, read_table(spark, source_dir, "patients"),
                               read_table(spark, source_dir, "organizations"))
    checked.filter(F.size("faults") > 0).write.mode("errorifexists").parquet(f"{root}/{QUARANTINE}")
    checked.filter(F.size("faults") == 0).drop("faults").write.mode("errorifexists").parquet(f"{root}/{SOUND}")
    return spark.read.parquet(f"{root}/{QUARANTINE}").select("src_order", "encounter_id", "faults")


DISCHARGE_VALIDATION_SQL = f"""
WITH f AS (
  SELECT e.src_order, e.encounter_id, list_filter([
    CASE WHEN p.patient_id IS NULL THEN 'unknown_patient' END,
    CASE WHEN p.patient_id IS NOT NULL AND p.birth_date IS NULL THEN 'no_birth_date' END,
    CASE WHEN p.patient_id IS NOT NULL AND p.county IS NULL THEN 'no_county' END,
    CASE WHEN e.stop_ts IS NULL THEN 'no_discharge' END,
    CASE WHEN {q.utc_date('e.stop_ts')} < {q.utc_date('e.start_ts')} THEN 'negative_stay' END,
    CASE WHEN e.total_cost IS NULL OR NOT regexp_full_match(split_part(e.total_cost, '.', 1), '-?[0-9]+')
      THEN 'bad_charge' END,
    CASE WHEN o.organization_id IS NULL THEN 'unknown_hospital' END,
    CASE WHEN o.organization_id IS NOT NULL AND o.city IS NULL THEN 'no_hospital_city' END,
    CASE WHEN o.organization_id IS NOT NULL AND o.zip IS NULL THEN 'no_hospital_zip' END], lambda x: x IS NOT NULL) AS faults
  FROM encounters e LEFT JOIN patients p ON e.patient_id = p.patient_id
  LEFT JOIN organizations o ON e.organization_id = o.organization_id
  WHERE e.{q.INPATIENT})
SELECT * FROM f WHERE len(faults) > 0
"""


def _reported(version: Column) -> dict[str, Column]:
    """What a discharge record takes from its encounter row."""
    return {
        **{name: version[name] for name in ("patient_id", "organization_id", "payer_id", "reason_code")},
        "admtdate": dates.utc_date(version["start_ts"]),
        "dschdate": dates.utc_date(version["stop_ts"]),
        "charge": codes.charge_dollars(version["total_cost"]),
    }


def discharge_record_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge records that a run over the latest exports adds, removes or changes against the first exports.

    Only encounters that were exported again can differ, so the others are left out before any join.  The
    reason code matters only where no mapped claim gives the diagnosis.
    """
    version = F.struct("exported_at", "src_order", "encounter_class", "patient_id", "organization_id", "payer_id",
                       "reason_code", "start_ts", "stop_ts", "total_cost")
    runs = read_table(spark, source_dir, "encounters").groupBy("encounter_id").agg(
        F.min(version).alias("old"), F.max(version).alias("new")).filter("old.src_order <> new.src_order")
    known = read_table(spark, source_dir, "patients").select("patient_id")
    for run in ("old", "new"):
        person = known.select(F.col("patient_id").alias(f"{run}_patient"))
        runs = runs.join(person, F.col(f"{run}.patient_id") == F.col(f"{run}_patient"), "left").withColumn(
            f"in_{run}", F.col(f"{run}_patient").isNotNull()
            & F.coalesce(F.col(f"{run}.encounter_class") == encounters.INPATIENT, F.lit(False)))
    runs = runs.filter("in_old OR in_new")

    lines = read_table(spark, source_dir, "claims").join(runs.select("encounter_id"), "encounter_id", "left_semi")
    mapped = diagnoses.mapped_claim_lines(lines, crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk")))
    coverages = diagnoses.coverage_groups(mapped).select("encounter_id", "coverage_id").distinct()
    records = enrich.with_languages(runs, enrich.language_rows(read_table(spark, source_dir, "observations"))).join(
        coverages, "encounter_id", "left")

    old, new = _reported(F.col("old")), _reported(F.col("new"))
    differs = {name: ~old[name].eqNullSafe(new[name]) for name in old}
    differs["reason_code"] &= F.col("coverage_id").isNull()
    fields = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in differs.items()]))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    both = F.col("in_old") & F.col("in_new")
    return records.select(
        "encounter_id", "obs_order", "coverage_id", change.alias("change"),
        F.when(both, fields).otherwise(F.array().cast("array<string>")).alias("fields"),
    ).filter((F.col("change") != "changed") | (F.size("fields") > 0))


_RECORD_FIELDS = ("patient_id", "organization_id", "payer_id", "reason_code", "admtdate", "dschdate", "charge")


def _run_sql(direction: str) -> str:
    """Records of the run that takes each encounter's first row in the order ``direction``."""
    return f"""(
  SELECT e.encounter_id, l.obs_order, g.coverage_id, e.patient_id, e.organization_id, e.payer_id,
    CASE WHEN g.coverage_id IS NULL THEN e.reason_code END AS reason_code,
    {q.utc_date('e.start_ts')} AS admtdate, {q.utc_date('e.stop_ts')} AS dschdate, {q.charge('e.total_cost')} AS charge
  FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY exported_at {direction}, src_order {direction})
          AS rn FROM encounters) e
  JOIN patients p ON e.patient_id = p.patient_id
  LEFT JOIN lang l ON l.encounter_id = e.encounter_id LEFT JOIN grp g ON g.encounter_id = e.encounter_id
  WHERE e.rn = 1 AND e.{q.INPATIENT})"""


DISCHARGE_RECORD_DIFF_SQL = f"""
WITH {q.CROSSWALK}, {q.LANGUAGE_ROWS}, {q.GROUPS}, o AS {_run_sql('ASC')}, n AS {_run_sql('DESC')},
d AS (SELECT coalesce(o.encounter_id, n.encounter_id) AS encounter_id, coalesce(o.obs_order, n.obs_order) AS obs_order,
        coalesce(o.coverage_id, n.coverage_id) AS coverage_id,
        CASE WHEN o.encounter_id IS NULL THEN 'added' WHEN n.encounter_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_filter([{', '.join(
            f"CASE WHEN o.encounter_id IS NOT NULL AND n.encounter_id IS NOT NULL AND o.{f} IS DISTINCT FROM n.{f} "
            f"THEN '{f}' END" for f in _RECORD_FIELDS)}], lambda x: x IS NOT NULL) AS fields
      FROM o FULL JOIN n ON o.encounter_id = n.encounter_id AND coalesce(o.obs_order, -1) = coalesce(n.obs_order, -1)
        AND coalesce(o.coverage_id, '') = coalesce(n.coverage_id, ''))
SELECT * FROM d WHERE change <> 'changed' OR len(fields) > 0
"""
