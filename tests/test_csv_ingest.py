"""From simulator-style CSV exports to the PDD record (the worked example, written as CSV)."""

import os
import tempfile

from tests.test_records import EXPECTED_PDD
from wardline.plans import extracts
from wardline.sources.csv_exports import ingest_csv_exports
from wardline.sources.tables import Sources


def _write(path: str, header: str, rows: list[dict[int, str]], width: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for row in rows:
            f.write(",".join(row.get(i, "") for i in range(width)) + "\n")


def test_csv_exports_to_pdd_record(spark):
    # the worked example as made-up simulator CSV files: only the read positions are filled
    root = tempfile.mkdtemp(prefix="wardline-test-")
    exports = os.path.join(root, "output")
    _write(f"{exports}/csv/patients.csv", "Id,BIRTHDATE", [
        {0: "p1", 1: "1990-02-28", 3: "999-12-3456", 13: "white", 14: "nonhispanic", 15: "F",
         17: "1 Main St", 18: "Delano", 19: "California", 20: "Kern County"}], 23)
    _write(f"{exports}/csv/encounters.csv", "Id,START", [
        {0: "e1", 1: "2023-05-27T23:30:00Z", 2: "2023-05-30T01:00:00Z", 3: "p1", 4: "o1", 6: "y1",
         7: "inpatient", 11: "12345.99", 13: "111"}], 14)
    _write(f"{exports}/csv/procedures.csv", "START", [
        {0: "2023-05-27T23:45:00Z", 3: "e1", 4: "66348005"},
        {0: "2023-05-28T02:00:00Z", 3: "e1", 4: "11466000"}], 5)
    _write(f"{exports}/csv/observations.csv", "DATE", [
        {2: "e1", 5: "Preferred language", 6: "Spanish"}], 7)
    _write(f"{exports}/csv/organizations.csv", "Id,NAME", [
        {0: "o1", 1: "EXAMPLE BAY HOSPITAL", 3: "LOS ANGELES", 5: "900001234"}], 6)
    _write(f"{exports}/csv/payers.csv", "Id,NAME,OWNERSHIP", [{0: "y1", 1: "Aetna", 2: "PRIVATE"}], 3)
    _write(f"{exports}/cpcds/CPCDS_Claims.csv", "claim", [
        {8: "e1", 21: "c1", 88: "999", 90: "Y"}, {8: "e1", 21: "c1", 88: "222", 90: "Y"},
        {8: "e1", 21: "c1", 88: "111", 90: "N"}], 91)
    _write(f"{exports}/cpcds/CPCDS_Coverages.csv", "coverage", [{0: "c1", 4: "PPO"}], 5)
    _write(f"{root}/crosswalk.csv", "SNOMED,ICD", [{0: "111", 1: " DX1"}, {0: "222", 1: " DX2"}], 2)
    _write(f"{root}/hospitals.csv", "provider_num", [{2: "EXAMPLE BAY HOSPITAL", 19: "106999001"}], 20)

    tables = os.path.join(root, "tables")
    ingest_csv_exports(spark, exports, f"{root}/crosswalk.csv", f"{root}/hospitals.csv", tables)
    rows = extracts.pdd_records(Sources.load(spark, tables)).collect()
    assert len(rows) == 1
    got = rows[0].asDict()
    for field, want in EXPECTED_PDD.items():
        assert got[field] == want, (field, got[field], want)


def test_malformed_records_are_told_apart(spark, tmp_path):
    """Made-up text: sound records with quoted marks and line breaks, and one record for each fault."""
    from wardline.plans.ingest import LOADED, load_checked_export

    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "src_order,city,county\n"
        '1,"Big ""Bay"",\nEast",Kern\n'
        "2, Delano ,\n"
        "3\n"
        '4,"a, b",Kern,x\n'
        'five,"a, ""b"", \nc",Kern\n', newline="")
    bad = load_checked_export(spark, f"{tmp_path}/csv", "city_county", str(tmp_path))
    assert {(r.src_order, r.fault, r.record) for r in bad.collect()} == {
        (3, "short", "3"), (4, "long", '4,"a, b",Kern,x'), (None, "value", 'five,"a, ""b"", \nc",Kern')}
    assert all(r.file.endswith("/a.csv") for r in bad.collect())
    loaded = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/{LOADED}").collect()}
    assert loaded == {(1, 'Big "Bay",\nEast', "Kern"), (2, " Delano ", None)}
