"""Command line: run one job over a folder of exports.

    spark-submit --py-files wardline.zip wardline/__main__.py pdd_extract --source /data/exports --out /data/out/pdd
    python -m wardline source_fill_rates --source /data/exports --out /data/out/fill

Extract jobs write their layout files to ``--out``; every other job writes
its result table there as CSV.
``ingest_csv`` turns the simulator's CSV output folder (``--source``) and
the two lookup files into the Parquet tables the other jobs read.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.draws import DEFAULT_SEED
from wardline.operators import patients
from wardline.operators.encounters import ENCOUNTER_CLASSES, INPATIENT, parse_year_range
from wardline.plans import clinical, core, extracts, ingest, reports, review, rules, selection, stays
from wardline.plans.records import ExtractOptions
from wardline.session import build_session
from wardline.sinks.files import write_csv
from wardline.sources.csv_exports import ingest_csv_exports
from wardline.sources.tables import read_table
from wardline.streaming import encounters as streaming

# Extracts that take the selection options (class, years, population, seed).
OPTION_JOBS = {
    "pdd_extract": extracts.pdd_extract,
    "pdd_verbose_extract": extracts.pdd_verbose_extract,
    "inpatient_csv_extract": extracts.inpatient_csv_extract,
    "inpatient_verbose_extract": extracts.inpatient_verbose_extract,
    "inpatient_fixed_width_extract": extracts.inpatient_fixed_width_extract,
}

# Extracts split by discharge year that take the same options.
YEARLY_JOBS = {
    "inpatient_yearly_extract": extracts.inpatient_yearly_extract,
}

# Jobs over a range of years.
RANGE_JOBS = {
    "pdd_yearly_extract": extracts.pdd_yearly_extract,
    "study_yearly_extract": extracts.study_yearly_extract,
}

# Streaming jobs, which continue from the state in ``--stream-state``.
STREAM_JOBS = {
    "streaming_discharge_extract": streaming.streaming_discharge_extract,
    "streaming_daily_discharges": streaming.streaming_daily_discharges,
}

# Other jobs that write their own files to an output folder.
WRITING_JOBS = {
    "larc_study_extract": extracts.larc_study_extract,
    "discharge_validation": review.discharge_validation,
    "source_ingest": ingest.source_ingest,
}

# Jobs that return a table.
TABLE_JOBS = {
    "discharge_core": core.discharge_core,
    "stage_row_counts": rules.stage_row_counts,
    "record_numbering": rules.record_numbering,
    "patient_numbering": rules.patient_numbering,
    "diagnosis_slots": clinical.diagnosis_slots,
    "verbose_code_lists": clinical.verbose_code_lists,
    "coverage_plan_overrides": clinical.coverage_plan_overrides,
    "unmatched_facilities": reports.unmatched_facilities,
    "unmapped_diagnosis_codes": reports.unmapped_diagnosis_codes,
    "orphan_references": reports.orphan_references,
    "source_fill_rates": reports.source_fill_rates,
    "pdd_fill_rates": extracts.pdd_fill_rates,
    "demographic_counts": reports.demographic_counts,
    "discharges_by_facility_year": reports.discharges_by_facility_year,
    "discharges_by_county_year": reports.discharges_by_county_year,
    "charges_by_payer_category": reports.charges_by_payer_category,
    "payer_mix_by_facility": reports.payer_mix_by_facility,
    "readmissions_30d": reports.readmissions_30d,
    "postpartum_larc_rate": reports.postpartum_larc_rate,
    "top_procedures_per_facility": reports.top_procedures_per_facility,
    "shared_ssn_patients": reports.shared_ssn_patients,
    "patient_linkage_components": reports.patient_linkage_components,
    "approx_distinct_patients_by_facility": reports.approx_distinct_patients_by_facility,
    "approx_stay_quantiles": reports.approx_stay_quantiles,
    "encounter_upsert": ingest.encounter_upsert,
    "care_episodes": stays.care_episodes,
    "daily_inpatient_census": stays.daily_inpatient_census,
    "coverage_at_admission": stays.coverage_at_admission,
    "expected_stay_by_facility": stays.expected_stay_by_facility,
    "comorbid_diagnoses": stays.comorbid_diagnoses,
    "discharge_record_diff": review.discharge_record_diff,
    "cohort_filter": selection.cohort_filter,
    "larc_study_encounters": selection.larc_study_encounters,
}


def _cohort(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """The patients that the cohort options select, or None without any."""
    if not (args.sex or args.ages or args.state or args.city):
        return None
    youngest, oldest = (int(age) for age in args.ages.split("-")) if args.ages else (None, None)
    return patients.cohort(read_table(spark, args.source, "patients"), sex=args.sex, min_age=youngest, max_age=oldest,
                           state=args.state, city=args.city, as_of=args.as_of).select("patient_id")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(
        [*OPTION_JOBS, *YEARLY_JOBS, *RANGE_JOBS, *STREAM_JOBS, *WRITING_JOBS, *TABLE_JOBS, "ingest_csv"]))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet exports")
    parser.add_argument("--out", required=True, help="output folder (must not exist yet)")
    parser.add_argument("--years", help="inclusive discharge years 'YYYY-YYYY' (pdd_yearly_extract: "
                        f"default {extracts.PDD_YEARS})")
    parser.add_argument("--encounter-class", default=INPATIENT, choices=ENCOUNTER_CLASSES,
                        help="encounter class the extracts select")
    parser.add_argument("--population", type=int, help="reproducible sample of this many patients")
    parser.add_argument("--sex", help="extracts: only patients of this sex, as coded in the export")
    parser.add_argument("--ages", help="extracts: inclusive range of completed years 'MIN-MAX' on --as-of")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="date of --ages, YYYY-MM-DD (default: today)")
    parser.add_argument("--state", help="extracts: only patients living in this state")
    parser.add_argument("--city", help="extracts: only patients living in this city")
    parser.add_argument("--stream-state", help="streaming jobs: folder of their state, to read only new files")
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED, help="seed of the drawn fields and samples")
    parser.add_argument("--single-file", action="store_true", help="extracts: write one file instead of parts")
    parser.add_argument("--crosswalk", help="ingest_csv: concept-to-ICD crosswalk CSV")
    parser.add_argument("--registry", help="ingest_csv: facility registry CSV")
    parser.add_argument("--cities", help="ingest_csv: CSV of cities and their counties")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "ingest_csv":
        if not (args.crosswalk and args.registry):
            parser.error("ingest_csv needs --crosswalk and --registry")
        ingest_csv_exports(spark, args.source, args.crosswalk, args.registry, args.out, cities_csv=args.cities)
        return
    options = ExtractOptions(encounter_class=args.encounter_class,
                             years=parse_year_range(args.years) if args.years else None,
                             seed=args.seed, population=args.population, cohort=_cohort(spark, args))
    if args.job in RANGE_JOBS:
        chosen = {"options": options} if args.job == "pdd_yearly_extract" else {}
        RANGE_JOBS[args.job](spark, args.source, years=args.years or extracts.PDD_YEARS, out_dir=args.out, **chosen)
    elif args.job in YEARLY_JOBS:
        YEARLY_JOBS[args.job](spark, args.source, out_dir=args.out, options=options)
    elif args.job in STREAM_JOBS:
        write_csv(STREAM_JOBS[args.job](spark, args.source, args.stream_state), args.out)
    elif args.job in OPTION_JOBS:
        OPTION_JOBS[args.job](spark, args.source, out_dir=args.out, options=options,
                              single_file=args.single_file)
    elif args.job in WRITING_JOBS:
        WRITING_JOBS[args.job](spark, args.source, out_dir=args.out)
    else:
        write_csv(TABLE_JOBS[args.job](spark, args.source), args.out)


if __name__ == "__main__":
    main()
