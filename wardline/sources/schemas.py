"""Declared schemas of the source exports.

Every export carries ``src_order`` (its position in the export) where file
order matters; ids and codes are text because leading zeros and stray
spaces are meaningful.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DateType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "patients": _schema(
        ("patient_id", S), ("src_order", L), ("birth_date", D), ("death_date", D),
        ("ssn", S), ("race", S), ("ethnicity", S), ("sex", S), ("street", S),
        ("city", S), ("state", S), ("county", S), ("zip", S),
    ),
    "encounters": _schema(
        ("encounter_id", S), ("src_order", L), ("start_ts", T), ("stop_ts", T),
        ("patient_id", S), ("organization_id", S), ("payer_id", S),
        ("encounter_class", S), ("code", S), ("description", S),
        ("total_cost", S), ("reason_code", S), ("reason_description", S),
        ("exported_at", T),
    ),
    "procedures": _schema(
        ("src_order", L), ("start_ts", T), ("stop_ts", T), ("patient_id", S),
        ("encounter_id", S), ("code", S), ("description", S), ("base_cost", S),
        ("reason_code", S),
    ),
    "observations": _schema(
        ("src_order", L), ("observed_at", T), ("patient_id", S), ("encounter_id", S),
        ("category", S), ("code", S), ("description", S), ("value", S),
        ("units", S), ("value_type", S),
    ),
    "organizations": _schema(
        ("organization_id", S), ("name", S), ("address", S), ("city", S),
        ("state", S), ("zip", S), ("phone", S), ("utilization", L),
    ),
    "payers": _schema(
        ("payer_id", S), ("name", S), ("ownership", S), ("city", S),
        ("state_headquartered", S), ("phone", S),
    ),
    "claims": _schema(
        ("claim_id", S), ("src_order", L), ("patient_id", S), ("encounter_id", S),
        ("coverage_id", S), ("claim_type", S), ("diagnosis_code", S),
        ("present_on_admission", S), ("line_amount", S), ("exported_at", T),
    ),
    "coverages": _schema(
        ("coverage_id", S), ("patient_id", S), ("payer_id", S),
        ("coverage_status", S), ("coverage_type", S), ("start_date", D),
        ("end_date", D),
    ),
    "code_crosswalk": _schema(("src_order", L), ("snomed_code", S), ("icd_code", S)),
    "hospital_registry": _schema(
        ("src_order", L), ("provider_num", S), ("npi", S), ("name", S),
        ("address", S), ("city", S), ("state", S), ("zip", S),
        ("bed_count", L), ("hcai_id", S),
    ),
    "patient_attributes": _schema(
        ("patient_id", S), ("number_of_children", I), ("marital_status", S),
        ("recorded_at", T),
    ),
}

# The exports of the patient-care system; cities and their counties are a table of the library's users.
SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

SCHEMAS["city_county"] = _schema(("src_order", L), ("city", S), ("county", S))

# Fixed-size lookup exports: they do not grow with the clinical data.
LOOKUP_TABLES = ("payers", "organizations", "code_crosswalk", "hospital_registry")

# Positions read from the simulator's headerless-by-meaning CSV exports
# (zero-based position -> column name).  Only these columns carry meaning.
CSV_POSITIONS: dict[str, dict[int, str]] = {
    "patients": {0: "patient_id", 1: "birth_date", 3: "ssn", 13: "race", 14: "ethnicity",
                 15: "sex", 17: "street", 18: "city", 19: "state", 20: "county", 22: "zip"},
    "encounters": {0: "encounter_id", 1: "start_ts", 2: "stop_ts", 3: "patient_id",
                   4: "organization_id", 6: "payer_id", 7: "encounter_class",
                   11: "total_cost", 13: "reason_code"},
    "procedures": {0: "start_ts", 3: "encounter_id", 4: "code"},
    "observations": {2: "encounter_id", 5: "description", 6: "value"},
    "organizations": {0: "organization_id", 1: "name", 3: "city", 5: "zip"},
    "payers": {0: "payer_id", 1: "name", 2: "ownership"},
    "claims": {8: "encounter_id", 21: "coverage_id", 88: "diagnosis_code",
               90: "present_on_admission"},
    "coverages": {0: "coverage_id", 4: "coverage_type"},
    "code_crosswalk": {0: "snomed_code", 1: "icd_code"},
    "hospital_registry": {2: "name", 19: "hcai_id"},
    "city_county": {0: "city", 1: "county"},
}
