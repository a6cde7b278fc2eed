"""Small source tables built in tests; every column not given is null."""

from __future__ import annotations

import datetime as dt

from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import Sources


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DDTHH:MM:SSZ' text."""
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark, **tables: list[dict]) -> Sources:
    return Sources(**{name: table(spark, name, tables.get(name, [])) for name in SCHEMAS})


def one_record_case() -> dict[str, list[dict]]:
    """The worked example: one inpatient stay of one patient (values made up for the test)."""
    return {
        "patients": [dict(patient_id="p1", src_order=1, birth_date=d("1990-02-28"), ssn="999-12-3456",
                          race="white", ethnicity="nonhispanic", sex="F", street="1 Main St",
                          city="Delano", state="California", county="Kern County", zip=None)],
        "encounters": [dict(encounter_id="e1", src_order=1, start_ts=ts("2023-05-27T23:30:00Z"),
                            stop_ts=ts("2023-05-30T01:00:00Z"), patient_id="p1", organization_id="o1",
                            payer_id="y1", encounter_class="inpatient", total_cost="12345.99",
                            reason_code="111", exported_at=ts("2023-06-01T00:00:00Z"))],
        "organizations": [dict(organization_id="o1", name="EXAMPLE BAY HOSPITAL",
                               city="LOS ANGELES", zip="900001234")],
        "hospital_registry": [dict(src_order=1, name="EXAMPLE BAY HOSPITAL", hcai_id="106999001")],
        "payers": [dict(payer_id="y1", name="Aetna", ownership="PRIVATE")],
        "observations": [dict(src_order=1, observed_at=ts("2023-05-28T00:00:00Z"), encounter_id="e1",
                              description="Preferred language", value="Spanish")],
        "procedures": [dict(src_order=1, start_ts=ts("2023-05-27T23:45:00Z"), encounter_id="e1", code="66348005"),
                       dict(src_order=2, start_ts=ts("2023-05-28T02:00:00Z"), encounter_id="e1", code="11466000")],
        "claims": [dict(claim_id="k1", src_order=1, encounter_id="e1", coverage_id="c1", diagnosis_code="999",
                        present_on_admission="Y"),
                   dict(claim_id="k1", src_order=2, encounter_id="e1", coverage_id="c1", diagnosis_code="222",
                        present_on_admission="Y"),
                   dict(claim_id="k1", src_order=3, encounter_id="e1", coverage_id="c1", diagnosis_code="111",
                        present_on_admission="N")],
        "coverages": [dict(coverage_id="c1", patient_id="p1", payer_id="y1", coverage_type="PPO")],
        "code_crosswalk": [dict(src_order=1, snomed_code="111", icd_code="DX1"),
                           dict(src_order=2, snomed_code="222", icd_code="DX2")],
    }
