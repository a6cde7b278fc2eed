"""The discharge record frame shared by both layouts.

Grain: one record per selected encounter row whose patient is known, per
preferred-language observation of the encounter (once if none), per
diagnosis group (distinct non-null coverage of the encounter's mapped
claim lines; once if none) and per coverages row of that group's coverage
(once if none).  Records are numbered in export order: patient, encounter,
language row, coverage.

Every per-encounter input (languages, diagnosis groups, procedure slots,
DRG) is aggregated to the encounter grain first and joined on
``encounter_id``, so the record side is shuffled on that key once and the
following joins reuse its partitioning.  Lookup tables are recoded
first; Spark broadcasts them only when their measured size is below its
broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.functions.draws import DEFAULT_SEED, uniform_choice
from wardline.operators import diagnoses, encounters, enrich, layouts, numbering, patients, procedures
from wardline.session import materialize
from wardline.sources.lookups import city_lookup, crosswalk_lookup, registry_lookup
from wardline.sources.tables import Sources

DATA_SET_BASE = 1_000_000_000
PATIENT_NUMBER_BASE = 100_000_000_000

# Export order of records.
RECORD_ORDER = ("patient_order", "src_order", "obs_order", "coverage_id")
# Column with the discharge year, kept for splitting layouts that don't report it.
YEAR = "dsch_yr"


@dataclass(frozen=True)
class ExtractOptions:
    """What one extract selects and how it fills drawn fields.

    ``cohort`` (a DataFrame with ``patient_id``) limits the patients;
    ``population`` keeps a reproducible sample of that many of them.
    """

    encounter_class: str | None = encounters.INPATIENT
    years: tuple[int, int] | None = None
    seed: int = DEFAULT_SEED
    country_code: str = "US"
    cohort: DataFrame | None = None
    population: int | None = None


def selected_encounters(src: Sources, options: ExtractOptions) -> DataFrame:
    """Encounter rows of the chosen class and discharge years."""
    enc = encounters.of_class(src.encounters, options.encounter_class)
    if options.years is not None:
        enc = encounters.discharged_in_years(enc, *options.years)
    return enc


def selected_patients(src: Sources, options: ExtractOptions) -> DataFrame:
    """Patients of the cohort and population sample, or all patients."""
    pats = src.patients
    if options.cohort is not None:
        pats = pats.join(options.cohort.select("patient_id").distinct(), "patient_id", "left_semi")
    if options.population is not None:
        pats = patients.sample(pats, options.population, options.seed)
    return pats


def mapped_claims(src: Sources) -> DataFrame:
    """Claim lines whose diagnosis maps through the prepared crosswalk."""
    return diagnoses.mapped_claim_lines(src.claims, crosswalk_lookup(src.code_crosswalk))


def coverage_rows(src: Sources) -> DataFrame:
    """Coverages rows (repeats kept: each gives its own record)."""
    return src.coverages.select("coverage_id", "coverage_type", F.lit(True).alias("has_coverage"))


def record_grain(src: Sources, options: ExtractOptions, groups: DataFrame | None = None,
                 enc_cols: tuple[str, ...] = ()) -> DataFrame:
    """Records' keys: encounter row, patient, language row and coverage.

    ``groups`` is a per (encounter_id, coverage_id) frame to fan out on; by
    default the distinct groups of the mapped claim lines.
    """
    enc = selected_encounters(src, options).select(
        "src_order", "encounter_id", "patient_id", *enc_cols)
    pats = selected_patients(src, options).select(
        "patient_id", F.col("src_order").alias("patient_order"), "ssn")
    base = enc.join(pats, "patient_id")
    base = enrich.with_languages(base, enrich.language_rows(src.observations))
    if groups is None:
        selected = mapped_claims(src).join(enc.select("encounter_id"), "encounter_id", "left_semi")
        groups = diagnoses.coverage_groups(selected).select(
            "encounter_id", "coverage_id").distinct()
    fanned = groups.join(coverage_rows(src), "coverage_id", "left")
    return base.join(fanned, "encounter_id", "left")


def number_records(records: DataFrame) -> DataFrame:
    """Add counter and data_id in export order."""
    order = [F.col(c).asc_nulls_first() for c in RECORD_ORDER]
    numbered = numbering.number_rows(records, order, "counter")
    return numbered.withColumn("data_id", F.lit(DATA_SET_BASE) + F.col("counter"))


def patient_numbers(enc: DataFrame, pats: DataFrame) -> DataFrame:
    """(patient_id, pat_id) of every selected patient with a selected encounter.

    ``pat_id`` counts the distinct SSNs up to the patient's records.  Records are in patient order and a
    patient has one SSN, so the count is taken over patients, before any record is built.
    """
    present = enc.select("patient_id").distinct()
    return _numbered(pats.select("patient_id", "src_order", "ssn").join(present, "patient_id", "left_semi"))


def _numbered(found: DataFrame) -> DataFrame:
    numbered = numbering.number_rows(found, [F.col("src_order").asc_nulls_first()], "_n")
    counted = numbering.running_distinct_count(numbered, codes.ssn_key(F.col("ssn")), "_n", "_distinct")
    return counted.select("patient_id", (F.lit(PATIENT_NUMBER_BASE) + F.col("_distinct")).alias("pat_id"))


def _draws(seed: int, key: Column) -> list[Column]:
    """Admission type, point of origin, route, disposition and DNR, keyed on the encounter row."""
    admtype = uniform_choice(codes.ADMISSION_TYPES, seed, "admtype_ns", key)
    origin = F.when(admtype == codes.NEWBORN_ADMISSION,
                    uniform_choice(codes.ORIGINS_FOR_NEWBORN, seed, "srcpo_ns:4", key)).otherwise(
        uniform_choice(codes.ORIGINS, seed, "srcpo_ns", key))
    route = F.when(admtype == codes.EMERGENCY_ADMISSION,
                   uniform_choice(codes.ROUTES_FOR_EMERGENCY, seed, "srcroute_ns:1", key)).otherwise(
        F.lit(codes.ROUTE_DEFAULT))
    return [
        admtype.alias("admtype_ns"),
        origin.alias("srcpo_ns"),
        route.alias("srcroute_ns"),
        uniform_choice(codes.DISPOSITION_CODES, seed, "disp", key).alias("disp"),
        uniform_choice(codes.DNR_FLAGS, seed, "dnr", key).alias("dnr"),
    ]


def admission_draws(encounter_rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Drawn admission fields, disposition and DNR flag per encounter row."""
    return encounter_rows.select("src_order", *_draws(seed, F.col("src_order")))


def date_parts(start_ts: Column, stop_ts: Column) -> list[Column]:
    """Admission and discharge date texts and calendar parts."""
    admit, dsch = dates.utc_date(start_ts), dates.utc_date(stop_ts)
    return [
        F.date_format(admit, dates.MMDDYYYY).alias("admtdate"),
        F.date_format(admit, dates.YYYYMMDD).alias("admtdate_ip"),
        dates.weekday_code(admit).alias("admtday"),
        F.month(admit).alias("admtmth"),
        F.quarter(admit).alias("qtr_adm"),
        F.year(admit).alias("admtyr"),
        F.date_format(dsch, dates.MMDDYYYY).alias("dschdate"),
        F.date_format(dsch, dates.YYYYMMDD).alias("dschdate_ip"),
        F.month(dsch).alias("mth_dsch"),
        F.quarter(dsch).alias("qtr_dsch"),
        F.year(dsch).alias("dsch_yr"),
    ]


def ages_and_stays(birth: Column, start_ts: Column, stop_ts: Column) -> list[Column]:
    """Ages in days and years, age bands, length of stay and adjusted stay."""
    admit, dsch = dates.utc_date(start_ts), dates.utc_date(stop_ts)
    years_adm = dates.completed_years(birth, admit)
    years_dsch = dates.completed_years(birth, dsch)
    los = dates.days_between(admit, dsch)
    return [
        dates.age_in_days(birth, admit).alias("agdyadm"),
        dates.age_in_days(birth, dsch).alias("agdydsch"),
        years_adm.alias("agyradm"),
        years_dsch.alias("agyrdsch"),
        dates.age_band(years_adm, 5).alias("agecatadm"),
        dates.age_band(years_dsch, 5).alias("agecatdsch"),
        dates.age_band(years_dsch, 10).alias("agecatdsch10"),
        los.alias("los"),
        dates.adjusted_stay(los).alias("los_adj"),
    ]


def coverage_codes(pay_cat: Column, coverage_type: Column, has_coverage: Column,
                   plan: Column) -> list[Column]:
    """Type of coverage and plan code with the self-pay and non-HMO overrides."""
    raw_type = F.when(has_coverage, codes.coverage_type_code(coverage_type))
    pay_type = F.when(pay_cat.isin(*codes.SELF_PAY_CATEGORIES), F.lit("0")).otherwise(raw_type)
    pay_plan = F.when(pay_type.isin(*codes.NON_HMO_COVERAGE), F.lit(codes.PLAN_DEFAULT)).otherwise(plan)
    return [pay_type.alias("pay_type"), pay_plan.alias("pay_plan")]


class StageCounts:
    """Rows that pass each stage of an extract, counted by the run that writes it.

    Should Spark have to repeat tasks of a stage whose results were lost with an executor, it may count their
    rows again; ``records`` and the rows that are written between stages are safe from that.
    """

    def __init__(self) -> None:
        self._stages: dict[str, tuple[Observation, DataFrame]] = {}

    def watch(self, rows: DataFrame, stage: str) -> DataFrame:
        """``rows``, counted as ``stage`` when they are first computed."""
        self._stages[stage] = Observation(), rows
        return rows.observe(self._stages[stage][0], F.count(F.lit(1)).alias("rows"))

    def rows(self) -> dict[str, int]:
        """Stage -> rows, in the order of the stages; to be called once the extract is written."""
        return {stage: self._count(*watched) for stage, watched in self._stages.items()}

    @staticmethod
    def _count(seen: Observation, rows: DataFrame) -> int:
        try:
            return seen.get["rows"]
        except Py4JJavaError:  # a join with an empty table: Spark dropped the stage from its plan, and the count with it
            return rows.count()


def selection(src: Sources, options: ExtractOptions, fields: Sequence[layouts.Field], stages: StageCounts) -> DataFrame:
    """Selected encounter rows with their patient, one for each language row, written once for all later steps."""
    rows = stages.watch(selected_encounters(src, options).select(
        "src_order", "encounter_id", "patient_id", "organization_id", "payer_id", "start_ts", "stop_ts", "total_cost",
        "reason_code"), "inpatient")
    people = patients.demographics(selected_patients(src, options))
    needed = ("patient_id", "patient_order", "birth_date", "ssn")
    people = people.select(*[c for c in people.columns if c in needed or layouts.uses(fields, c)])
    base = stages.watch(rows.join(people, "patient_id"), "with_patient")
    spoken = enrich.with_languages(base, enrich.language_rows(src.observations))
    return materialize(stages.watch(spoken, "with_language"), "selected-encounters")


def discharge_records(src: Sources, options: ExtractOptions = ExtractOptions(),
                      fields: Sequence[layouts.Field] = layouts.PDD_FIELDS, stages: StageCounts | None = None) -> DataFrame:
    """Numbered discharge records with every column that ``fields`` are filled from.

    Patients are numbered, and procedure and diagnosis lists kept beyond their slots, only for layouts that
    report them.  Claims and procedures of encounters that are not selected go before anything is grouped.
    A procedure's day counts from the admission of its encounter's first selected row.
    """
    seed, stages = options.seed, stages or StageCounts()
    crosswalk = crosswalk_lookup(src.code_crosswalk)
    facilities = enrich.facility_table(src.organizations, registry_lookup(src.hospital_registry),
                                       city_lookup(src.city_county))

    base = selected = selection(src, options, fields, stages)
    encounter_ids = selected.select("encounter_id")
    base = enrich.with_facility(base, facilities)
    base = enrich.with_payer(base, src.payers)
    base = diagnoses.with_reason_icd(base, crosswalk)
    if layouts.uses(fields, "pat_id"):
        people = selected.select("patient_id", F.col("patient_order").alias("src_order"), "ssn").distinct()
        base = base.join(_numbered(people), "patient_id")

    dated = materialize(stages.watch(procedures.dated_procedures(src.procedures, procedures.admissions(selected)),
                                     "procedures"), "dated-procedures")
    recoded = dated.withColumn("code", procedures.recode_devices(F.col("code"), seed, F.col("proc_order")))
    if layouts.uses(fields, "all_procedures"):
        lists = procedures.procedure_whole_lists(recoded).withColumnRenamed("procedures", "all_procedures").withColumn(
            "procedures", F.slice("all_procedures", 1, procedures.PROCEDURE_SLOTS))
    else:
        lists = procedures.procedure_slot_lists(recoded)
    base = base.join(stages.watch(lists, "procedure_lists"), "encounter_id", "left")
    base = base.join(procedures.delivery_drgs(dated), "encounter_id", "left")

    mapped = stages.watch(diagnoses.coverage_groups(diagnoses.mapped_claim_lines(
        src.claims.join(encounter_ids, "encounter_id", "left_semi"), crosswalk)), "diagnoses")
    if layouts.uses(fields, "all_diagnoses"):
        groups = diagnoses.diagnosis_whole_lists(mapped).withColumnRenamed("diagnoses", "all_diagnoses").withColumn(
            "diagnoses", F.slice("all_diagnoses", 1, diagnoses.DIAGNOSIS_SLOTS))
    else:
        groups = diagnoses.diagnosis_slot_lists(mapped)
    fanned = stages.watch(groups, "diagnosis_lists").join(coverage_rows(src), "coverage_id", "left")
    base = base.join(fanned, "encounter_id", "left")

    first_dx = F.get(F.col("diagnoses"), 0)
    derived = base.select(
        "*",
        F.lit(codes.TYPE_OF_CARE).alias("typcare"),
        F.lit(options.country_code).alias("country_code"),
        *date_parts(F.col("start_ts"), F.col("stop_ts")),
        *ages_and_stays(F.col("birth_date"), F.col("start_ts"), F.col("stop_ts")),
        F.coalesce(first_dx.getField("code"), F.col("reason_icd")).alias("diag_p"),
        first_dx.getField("poa").alias("poa_p"),
        codes.charge_dollars(F.col("total_cost")).alias("charge"),
        *coverage_codes(F.col("pay_cat"), F.col("coverage_type"),
                        F.coalesce(F.col("has_coverage"), F.lit(False)), F.col("plan_code")),
        *_draws(seed, F.col("src_order")),
    )
    derived = enrich.with_language_codes(derived, seed)
    # columns that no field needs go before the records are written; sorting them samples what it sorts, so
    # without this write every join above would run twice
    joined = derived.select(*[c for c in derived.columns if c in (*RECORD_ORDER, YEAR) or layouts.uses(fields, c)])
    return number_records(materialize(stages.watch(joined, "records"), "unsorted-records"))


def study_cohort(src: Sources, as_of: dt.date) -> DataFrame:
    """The contraception study cohort: California women aged 15-50 with children."""
    women = patients.cohort(src.patients, sex="F", min_age=15, max_age=50, state="California",
                            as_of=as_of)
    return patients.with_children(women, src.patient_attributes).select("patient_id")
