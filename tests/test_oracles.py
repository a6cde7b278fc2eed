"""Every job that has a DuckDB statement returns exactly that statement's rows."""

import pytest

from tests.compare import assert_same, data_dir
from wardline.plans import clinical, core, extracts, ingest, refresh, reports, review, rules, selection, stays
from wardline.streaming import claims
from wardline.streaming import encounters as streaming

CASES = [
    (core.discharge_core, core.DISCHARGE_LIST_SQL),
    (selection.patient_demographics, selection.PATIENT_DEMOGRAPHICS_SQL),
    (selection.sex_code, selection.SEX_CODE_SQL),
    (selection.encounter_class_filter, selection.ENCOUNTER_CLASS_FILTER_SQL),
    (selection.discharge_year_filter, selection.DISCHARGE_YEAR_FILTER_SQL),
    (selection.preferred_language, selection.PREFERRED_LANGUAGE_SQL),
    (selection.hospital_county_codes, selection.HOSPITAL_COUNTY_CODES_SQL),
    (selection.cohort_filter, selection.COHORT_FILTER_SQL),
    (selection.keep_rule_mothers, selection.KEEP_RULE_MOTHERS_SQL),
    (selection.larc_study_encounters, selection.LARC_STUDY_ENCOUNTERS_SQL),
    (selection.study_matched_controls, selection.STUDY_MATCHED_CONTROLS_SQL),
    (selection.facility_ids, selection.FACILITY_IDS_SQL),
    (selection.payer_enrichment, selection.PAYER_ENRICHMENT_SQL),
    (selection.language_fanout, selection.LANGUAGE_FANOUT_SQL),
    (selection.patient_encounter_join, selection.PATIENT_ENCOUNTER_JOIN_SQL),
    (clinical.procedure_days, clinical.PROCEDURE_DAYS_SQL),
    (clinical.procedure_lists, clinical.PROCEDURE_LISTS_SQL),
    (clinical.delivery_drg, clinical.DELIVERY_DRG_SQL),
    (clinical.drg_whitelist, clinical.DRG_WHITELIST_SQL),
    (clinical.crosswalk_load, clinical.CROSSWALK_LOAD_SQL),
    (clinical.registry_load, clinical.REGISTRY_LOAD_SQL),
    (clinical.mapped_claim_diagnoses, clinical.MAPPED_CLAIM_DIAGNOSES_SQL),
    (clinical.encounter_reason_icd, clinical.ENCOUNTER_REASON_ICD_SQL),
    (clinical.diagnosis_slots, clinical.DIAGNOSIS_SLOTS_SQL),
    (clinical.verbose_code_lists, clinical.VERBOSE_CODE_LISTS_SQL),
    (clinical.coverage_plan_overrides, clinical.COVERAGE_PLAN_OVERRIDES_SQL),
    (rules.admission_discharge_dates, rules.ADMISSION_DISCHARGE_DATES_SQL),
    (rules.ages_and_stays, rules.AGES_AND_STAYS_SQL),
    (rules.record_numbering, rules.RECORD_NUMBERING_SQL),
    (rules.patient_numbering, rules.PATIENT_NUMBERING_SQL),
    (rules.stage_row_counts, rules.STAGE_ROW_COUNTS_SQL),
    (extracts.extract_run_report, extracts.EXTRACT_RUN_REPORT_SQL),
    (extracts.pdd_yearly_extract, extracts.PDD_YEARLY_EXTRACT_SQL),
    (extracts.inpatient_yearly_extract, extracts.INPATIENT_YEARLY_EXTRACT_SQL),
    (extracts.study_yearly_extract, extracts.STUDY_YEARLY_EXTRACT_SQL),
    (reports.source_fill_rates, reports.SOURCE_FILL_RATES_SQL),
    (reports.demographic_counts, reports.DEMOGRAPHIC_COUNTS_SQL),
    (reports.discharges_by_facility_year, reports.DISCHARGES_BY_FACILITY_YEAR_SQL),
    (reports.charges_by_payer_category, reports.CHARGES_BY_PAYER_CATEGORY_SQL),
    (reports.unmapped_diagnosis_codes, reports.UNMAPPED_DIAGNOSIS_CODES_SQL),
    (reports.orphan_references, reports.ORPHAN_REFERENCES_SQL),
    (reports.shared_ssn_patients, reports.SHARED_SSN_PATIENTS_SQL),
    (reports.postpartum_larc_rate, reports.POSTPARTUM_LARC_RATE_SQL),
    (reports.top_procedures_per_facility, reports.TOP_PROCEDURES_PER_FACILITY_SQL),
    (reports.unmatched_facilities, reports.UNMATCHED_FACILITIES_SQL),
    (reports.discharges_by_county_year, reports.DISCHARGES_BY_COUNTY_YEAR_SQL),
    (reports.payer_mix_by_facility, reports.PAYER_MIX_BY_FACILITY_SQL),
    (reports.readmissions_30d, reports.READMISSIONS_30D_SQL),
    (stays.care_episodes, stays.CARE_EPISODES_SQL),
    (stays.daily_inpatient_census, stays.DAILY_INPATIENT_CENSUS_SQL),
    (stays.coverage_at_admission, stays.COVERAGE_AT_ADMISSION_SQL),
    (stays.expected_stay_by_facility, stays.EXPECTED_STAY_BY_FACILITY_SQL),
    (stays.comorbid_diagnoses, stays.COMORBID_DIAGNOSES_SQL),
    (stays.readmission_curve, stays.READMISSION_CURVE_SQL),
    (review.discharge_validation, review.DISCHARGE_VALIDATION_SQL),
    (review.discharge_record_diff, review.DISCHARGE_RECORD_DIFF_SQL),
    (refresh.yearly_refresh, refresh.YEARLY_REFRESH_SQL),
    (ingest.source_ingest, ingest.SOURCE_INGEST_SQL),
    (ingest.encounter_upsert, ingest.ENCOUNTER_UPSERT_SQL),
    (claims.claims_matching_stream, claims.CLAIMS_MATCHING_STREAM_SQL),
    (streaming.streaming_discharge_extract, streaming.STREAMING_DISCHARGE_EXTRACT_SQL),
    (streaming.streaming_daily_discharges, streaming.STREAMING_DAILY_DISCHARGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, scale, job, sql):
    source_dir = data_dir(scale)
    result = job(spark, source_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert_same(result, source_dir, sql)


def test_draw_and_recode_domains(spark):
    source_dir = data_dir("sf0.01")
    adm = rules.admission_fields(spark, source_dir).collect()
    assert all(r.srcpo_ns in ("5", "6") for r in adm if r.admtype_ns == "4")
    assert all(r.srcroute_ns in ("1", "2") for r in adm if r.admtype_ns == "1")
    assert all(r.srcroute_ns == "3" for r in adm if r.admtype_ns != "1")
    recoded = {r.proc_order: r.code for r in clinical.procedure_recode(spark, source_dir).collect()}
    raw = {r.src_order: r.code for r in spark.read.parquet(f"{source_dir}/procedures.parquet").collect()}
    for order, code in raw.items():
        if code == "65200003":
            assert recoded[order] in ("0UH97HZ", "0UH98HZ")
        elif code == "169553002":
            assert recoded[order] in ("0JHD3HZ", "0JHF3HZ")
        else:
            assert recoded[order] == code
    langs = rules.language_imputation(spark, source_dir).collect()
    assert all(r.pls_wrtin is not None for r in langs)


def test_record_plans_stay_in_the_jvm(spark):
    from wardline.plans.records import discharge_records
    from wardline.sources.tables import Sources

    plan = discharge_records(Sources.load(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
