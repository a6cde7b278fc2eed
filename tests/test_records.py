"""The discharge record frame on hand-built cases."""

from pyspark.sql import functions as F

from tests.builders import d, one_record_case, sources, ts
from wardline.operators import layouts
from wardline.plans import extracts, records

EXPECTED_PDD = dict(
    typcare=1, oshpd_id="999001", oshpd_id9="106999001", hplzip="90000", hplcnty="19",
    data_id=1000000001, pat_id=100000000001, counter=1, bthdate="02281990", dob_raw="02281990",
    agdyadm=0, agdydsch=0, agyradm=33, agyrdsch=33, agecatadm="06", agecatdsch="06", agecatdsch10="03",
    sex="F", ethncty="E2", race1="R5", admtdate="05272023", admtday=0, admtmth=5, qtr_adm=2, admtyr=2023,
    dschdate="05302023", mth_dsch=5, qtr_dsch=2, dsch_yr=2023, los=3, los_adj=3, MSDRG="788", MDC="14",
    diag_p="DX2", poa_p="Y", odiag1="DX1", opoa1="N", odiag2=None,
    proc_p="66348005", proc_pdt="20230527", proc_pdy=0, oproc1="11466000", procdt1="20230528", procdy1=1,
    oproc2=None, ssn="999123456", rln="999123456", abstrec="999-12-3456", charge=12345, charge_adj=12345,
    pay_cat="03", pay_type="2", pay_plan="0000", pls_abbr="SPA", pls_wrtin="Spanish", patcnty="15",
    patzip="XXXXX", race2=None, ecm1=None,
)


def test_one_record_end_to_end(spark):
    src = sources(spark, **one_record_case())
    rows = extracts.pdd_records(src).collect()
    assert len(rows) == 1
    got = rows[0].asDict()
    for field, want in EXPECTED_PDD.items():
        assert got[field] == want, (field, got[field], want)
    assert got["admtype_ns"] in ("1", "2", "3", "4", "5", "9")
    assert got["disp"] is not None and got["dnr"] in ("Y", "N")


def test_inpatient_layouts(spark):
    src = sources(spark, **one_record_case())
    csv = extracts.inpatient_records(src).collect()[0].asDict()
    assert csv["Admission Date"] == "20230527" and csv["Discharge Date"] == "20230530"
    assert csv["Facility Identification Number"] == "999001"
    assert csv["Payer Category"] == "03" and csv["Patient SSN"] == "999123456"
    verbose = extracts.inpatient_records(src, verbose=True).collect()[0].asDict()
    assert verbose["Facility Name"] == "EXAMPLE BAY HOSPITAL"
    assert verbose["Procedure Codes"] == "66348005;11466000"
    assert verbose["Procedure Dates"] == "20230527;20230528"
    assert verbose["Diagnosis Codes"] == "DX2;DX1" and verbose["Present on Admission"] == "Y;N"
    lines = [r.value for r in extracts.inpatient_lines(src).collect()]
    assert len(lines) == 1 and len(lines[0]) == layouts.LINE_WIDTH
    assert lines[0].startswith("1999001" + "02281990" + "F" + "E2" + "R5" + " " * 8)


def test_orphans_and_fan_out(spark):
    case = one_record_case()
    # a patient without encounters and an encounter without a known patient
    case["patients"].append(dict(patient_id="p2", src_order=2, birth_date=d("1980-01-01"), ssn=None))
    case["encounters"].append(dict(encounter_id="e9", src_order=2, start_ts=ts("2023-01-01T00:00:00Z"),
                                   stop_ts=ts("2023-01-02T00:00:00Z"), patient_id="ghost",
                                   encounter_class="inpatient", exported_at=ts("2023-06-01T00:00:00Z")))
    # a second language row and a second coverage give four records
    case["observations"].append(dict(src_order=2, observed_at=ts("2023-05-29T00:00:00Z"), encounter_id="e1",
                                     description="Preferred language", value="English"))
    case["claims"].append(dict(claim_id="k2", src_order=4, encounter_id="e1", coverage_id="c2",
                               diagnosis_code="111", present_on_admission="U"))
    case["coverages"].append(dict(coverage_id="c2", patient_id="p1", payer_id="y1", coverage_type="HMO"))
    rows = extracts.pdd_records(sources(spark, **case)).orderBy("counter").collect()
    assert [r.counter for r in rows] == [1, 2, 3, 4]
    assert [(r.pls_wrtin, r.pay_type, r.diag_p) for r in rows] == [
        ("Spanish", "2", "DX2"), ("Spanish", "1", "DX1"), ("English", "2", "DX2"), ("English", "1", "DX1")]
    assert {r.pat_id for r in rows} == {100000000001}
    assert [r.pay_plan for r in rows] == ["0000", "0176", "0000", "0176"]


def test_patient_numbers_share_repeated_ssns(spark):
    case = one_record_case()
    ssns = ["A", "A", None, "B", None]
    case["patients"] = [dict(patient_id=f"p{i}", src_order=i, birth_date=d("1990-01-01"), ssn=s)
                        for i, s in enumerate(ssns)]
    case["encounters"] = [dict(encounter_id=f"e{i}", src_order=i, start_ts=ts("2023-05-27T23:30:00Z"),
                               stop_ts=ts("2023-05-30T01:00:00Z"), patient_id=f"p{i}",
                               encounter_class="inpatient", exported_at=ts("2023-06-01T00:00:00Z"))
                          for i in range(5)]
    src = sources(spark, **case)
    rows = records.patient_numbers(records.selected_encounters(src, records.ExtractOptions()), src.patients)
    got = [r.pat_id - 100000000000 for r in rows.orderBy("patient_id").collect()]
    assert got == [1, 1, 2, 3, 3]


def test_long_procedure_list_and_unmapped_claims(spark):
    case = one_record_case()
    case["procedures"] = [dict(src_order=i, start_ts=ts("2023-05-28T02:00:00Z"), encounter_id="e1",
                               code="11466000" if i == 25 else f"P{i:02d}") for i in range(26)]
    case["claims"] = [dict(claim_id="k1", src_order=1, encounter_id="e1", coverage_id="c1",
                           diagnosis_code="999", present_on_admission="Y")]
    row = extracts.pdd_records(sources(spark, **case)).collect()[0].asDict()
    assert row["proc_p"] == "P00" and row["oproc24"] == "P24"
    assert row["MSDRG"] == "788"
    assert row["diag_p"] == "DX1" and row["poa_p"] is None
    assert row["pay_type"] is None and row["pay_plan"] == "0176"


def test_self_pay_overrides(spark):
    case = one_record_case()
    case["payers"] = [dict(payer_id="y1", name="NO_INSURANCE", ownership="NO_INSURANCE")]
    case["coverages"] = [dict(coverage_id="c1", patient_id="p1", payer_id="y1", coverage_type="HMO")]
    row = extracts.pdd_records(sources(spark, **case)).collect()[0]
    assert (row.pay_cat, row.pay_type, row.pay_plan) == ("08", "0", "0000")


def test_year_filter_and_study_cohort(spark):
    src = sources(spark, **one_record_case())
    assert extracts.pdd_records(src, records.ExtractOptions(years=(2024, 2025))).count() == 0
    assert extracts.pdd_records(src, records.ExtractOptions(years=(2023, 2023))).count() == 1
    cohort = src.patients.filter(F.lit(False)).select("patient_id")
    assert extracts.pdd_records(src, records.ExtractOptions(cohort=cohort)).count() == 0


def test_population_sample_limits_patients(spark):
    case = one_record_case()
    case["patients"].append(dict(case["patients"][0], patient_id="p2", src_order=2))
    case["encounters"].append(dict(case["encounters"][0], encounter_id="e2", src_order=2, patient_id="p2"))
    src = sources(spark, **case)
    assert extracts.pdd_records(src, records.ExtractOptions(population=1)).count() == 1
    assert extracts.pdd_records(src, records.ExtractOptions(population=5)).count() == 2


def test_hot_patient_encounter_and_ssn(spark):
    """One patient holds a third of the stays, one stay most procedures, many share the null SSN."""
    case = one_record_case()
    base_enc = case["encounters"][0]
    case["patients"] = [dict(case["patients"][0], patient_id=f"p{i}", src_order=i, ssn=None if i % 3 else "999-12-3456")
                        for i in range(60)]
    case["encounters"] = [dict(base_enc, encounter_id=f"e{i}", src_order=i,
                               patient_id="p0" if i < 100 else f"p{i % 60}") for i in range(300)]
    case["procedures"] = [dict(src_order=i, start_ts=ts("2023-05-28T02:00:00Z"), encounter_id="e0",
                               code=f"C{i:04d}") for i in range(600)]
    case["claims"], case["observations"] = [], []
    rows = extracts.pdd_records(sources(spark, **case)).collect()
    assert len(rows) == 300
    assert sorted(r.counter for r in rows) == list(range(1, 301))
    first = min(rows, key=lambda r: r.counter)
    assert first.proc_p == "C0000" and first.oproc24 == "C0024"
    # patients in export order: p0's 100 stays first, then the others by patient
    by_counter = sorted(rows, key=lambda r: r.counter)
    assert {r.pat_id for r in by_counter[:100]} == {100000000001}
    distinct_ssns = len({("sentinel" if i % 3 else "999123456") for i in range(60)})
    assert by_counter[-1].pat_id == 100000000000 + distinct_ssns


def test_records_do_not_depend_on_partitioning(spark):
    from tests.compare import data_dir
    from wardline.sources.tables import Sources

    source = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            src = Sources.load(spark, source)
            src = Sources(**{name: getattr(src, name).repartition(int(partitions)) for name in src.__dataclass_fields__})
            results.append(sorted((tuple(r) for r in extracts.pdd_records(src).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_stages_without_rows_are_reported(spark):
    case = one_record_case()
    for name, empty in (("encounters", True), ("claims", False), ("procedures", False)):
        rows = case | ({t: [] for t in ("encounters", "claims", "procedures")} if empty else {name: []})
        stages = records.StageCounts()
        made = records.discharge_records(sources(spark, **rows), stages=stages)
        assert stages.rows()["records"] == made.count() == (0 if empty else 1)
        assert stages.rows()["diagnoses"] == (0 if empty or name == "claims" else 2)
        assert stages.rows()["procedure_lists"] == (0 if empty or name == "procedures" else 1)
