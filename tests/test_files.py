"""Write-then-read round trips of the sinks, the CSV source and the ingest."""

import glob
import os
import tempfile

from tests.builders import one_record_case, sources
from tests.compare import data_dir
from wardline.operators import encounters, layouts
from wardline.plans import extracts, ingest, records
from wardline.sinks import files
from wardline.sources.csv_exports import read_csv_export


def _scratch():
    return tempfile.mkdtemp(prefix="wardline-test-")


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame([("a,b", ' "q" ', ""), (None, "x", "  lead")], "a string, b string, c string")
    path = files.write_csv(df, os.path.join(_scratch(), "out"), single_file=True)
    back = spark.read.options(**files.CSV_OPTIONS).schema(df.schema).csv(path)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    # an empty text and a null are both written as nothing
    assert got == sorted([("a,b", ' "q" ', None), (None, "x", "  lead")], key=repr)


def test_fixed_width_file_has_exact_lines(spark):
    src = sources(spark, **one_record_case())
    out = os.path.join(_scratch(), "fw")
    files.write_fixed_width(extracts.inpatient_lines(src), out)
    lines = [line for f in glob.glob(f"{out}/part-*") for line in open(f, encoding="utf-8").read().split("\n") if line]
    assert len(lines) == 1 and len(lines[0]) == layouts.LINE_WIDTH


def test_yearly_split_keeps_year_and_skips_empty_years(spark):
    case = one_record_case()
    case["encounters"].append(dict(case["encounters"][0], src_order=2, encounter_id="e2",
                                   stop_ts=case["encounters"][0]["stop_ts"].replace(year=2025),
                                   start_ts=case["encounters"][0]["start_ts"].replace(year=2025)))
    src = sources(spark, **case)
    laid = extracts.pdd_records(src)
    out = os.path.join(_scratch(), "yearly")
    files.write_by_year(laid, out, "dsch_yr")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/{files.YEAR_PARTITION}=*"))
    assert folders == ["discharge_year=2023", "discharge_year=2025"]
    back = spark.read.options(**files.CSV_OPTIONS).csv(f"{out}/discharge_year=2025")
    assert "dsch_yr" in back.columns and len(back.columns) == 213
    assert [r.dsch_yr for r in back.collect()] == ["2025"]


def test_year_range_is_validated():
    assert encounters.parse_year_range("2015-2020") == (2015, 2020)
    for bad in ("2020-2015", "2015", "15-20", "", "2015-20x"):
        try:
            encounters.parse_year_range(bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_positional_csv_export(spark):
    # a made-up simulator payers export: header names are ignored, positions count
    path = os.path.join(_scratch(), "payers.csv")
    with open(path, "w") as f:
        f.write("Id,NAME,OWNERSHIP,EXTRA\n")
        f.write('y1,Aetna,PRIVATE,1\n')
        f.write('y2,"Blue Cross, Blue Shield",PRIVATE,2\n')
        f.write("y3,,NO_INSURANCE,3\n")
    got = read_csv_export(spark, path, "payers").orderBy("src_order").collect()
    assert [(r.payer_id, r.name, r.ownership, r.src_order) for r in got] == [
        ("y1", "Aetna", "PRIVATE", 1), ("y2", "Blue Cross, Blue Shield", "PRIVATE", 2),
        ("y3", None, "NO_INSURANCE", 3)]


def test_positional_csv_timestamps(spark):
    path = os.path.join(_scratch(), "procedures.csv")
    with open(path, "w") as f:
        f.write("START,STOP,PATIENT,ENCOUNTER,CODE\n")
        f.write("2023-05-27T23:45:00Z,,p1,e1,66348005\n")
        f.write("not a time,,p1,e1,11466000\n")
    got = read_csv_export(spark, path, "procedures").orderBy("src_order").collect()
    assert str(got[0].start_ts) == "2023-05-27 23:45:00" and got[1].start_ts is None
    assert [r.code for r in got] == ["66348005", "11466000"]


def test_ingest_keeps_every_row(spark):
    src = data_dir("odd")
    counts = {r.table: r.rows for r in ingest.source_ingest(spark, src, os.path.join(_scratch(), "ingest")).collect()}
    for table, n in counts.items():
        assert spark.read.parquet(f"{src}/{table}.parquet").count() == n


def test_discharge_records_on_odd_tables(spark):
    from wardline.sources.tables import Sources
    recs = records.discharge_records(Sources.load(spark, data_dir("odd")))
    got = recs.select("counter").collect()
    assert sorted(r.counter for r in got) == list(range(1, len(got) + 1))


def test_inpatient_yearly_fixed_width(spark):
    from wardline.plans.extracts import inpatient_yearly_extract
    out = os.path.join(_scratch(), "ip-yearly")
    counts = {r.dsch_yr: r.records for r in
              inpatient_yearly_extract(spark, data_dir("sf0.001"), out_dir=out, fixed_width=True).collect()}
    lines = {}
    for folder in glob.glob(f"{out}/by_year/{files.YEAR_PARTITION}=*"):
        year = folder.rsplit("=", 1)[1]
        rows = [line for f in glob.glob(f"{folder}/part-*") for line in open(f, encoding="utf-8").read().split("\n") if line]
        assert all(len(line) == layouts.LINE_WIDTH for line in rows)
        lines[None if year == "__HIVE_DEFAULT_PARTITION__" else int(year)] = len(rows)
    assert lines == counts


def test_pdd_yearly_long_names(spark):
    from wardline.plans.extracts import pdd_yearly_extract
    out = os.path.join(_scratch(), "pdd-long")
    counts = pdd_yearly_extract(spark, data_dir("sf0.001"), out_dir=out, long_names=True).collect()
    folders = glob.glob(f"{out}/by_year/{files.YEAR_PARTITION}=*")
    assert len(folders) == len(counts) > 0
    header = open(glob.glob(f"{folders[0]}/part-*")[0], encoding="utf-8").readline()
    assert "Discharge Year" in header and header.startswith("Type of Care,")
