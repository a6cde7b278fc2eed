"""Output layouts and the single ``select`` that conforms records to them.

A layout is an ordered list of fields.  Each field has its short id (PDD
only), its long name, its fixed width, its justification and the record
expression (SQL text over the record's columns) that fills it (``None`` for
fields the data cannot fill; they are written empty).  Repeating groups are
generated by rule.

Records keep their code lists as arrays until this last projection, so the
wide rows only exist at export time.  The projection is sent to Spark as
one list of expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT, RIGHT = "left", "right"


@dataclass(frozen=True)
class Field:
    name: str
    width: int
    source: str | None
    fieldid: str | None = None
    justify: str = LEFT
    dtype: str = "string"

    def sql(self) -> str:
        return f"CAST({self.source if self.source is not None else 'NULL'} AS {self.dtype})"

    def column(self) -> Column:
        return F.expr(self.sql())


def _slot(array: str, index: int, part: str) -> str:
    """Element ``index`` (0-based) of a list column; null past the end."""
    return f"get({array}, {index}).{part}"


def diagnosis_fields(width: int, with_ids: bool) -> list[Field]:
    """Diagnosis 1..24 and their present-on-admission flags."""
    fields = []
    for i in range(1, 25):
        fields.append(Field(f"Diagnosis {i}", width, _slot("diagnoses", i, "code"),
                            f"odiag{i}" if with_ids else None))
        fields.append(Field(f"Present on Admission {i}", 1, _slot("diagnoses", i, "poa"),
                            f"opoa{i}" if with_ids else None))
    return fields


def procedure_fields(with_ids: bool) -> list[Field]:
    """Principal procedure and procedures 1..24: code, date and day number."""
    fields = []
    for i in range(25):
        label = "Principal " if i == 0 else ""
        suffix = "" if i == 0 else f" {i}"
        ids = ("proc_p", "proc_pdt", "proc_pdy") if i == 0 else (f"oproc{i}", f"procdt{i}", f"procdy{i}")
        parts = (("Procedure Code", 7, "code", "string"), ("Procedure Date", 8, "proc_date", "string"),
                 ("Procedure Days", 8, "proc_days", "int"))
        for (title, width, part, dtype), fid in zip(parts, ids):
            fields.append(Field(f"{label}{title}{suffix}", width, _slot("procedures", i, part),
                                fid if with_ids else None, dtype=dtype))
    return fields


def morbidity_fields() -> list[Field]:
    """External causes of morbidity 1..12 with their POA flags (not in the source data)."""
    fields = []
    for i in range(1, 13):
        fields.append(Field(f"External Causes of Morbidity {i}", 8, None, f"ecm{i}"))
        fields.append(Field(f"POA - External Causes of Morbidity {i}", 1, None, f"epoa{i}"))
    return fields


def _pdd(fieldid: str, name: str, width: int, source: str | None, dtype: str = "string") -> Field:
    return Field(name, width, source, fieldid, LEFT, dtype)


# The PDD layout's single fields before the repeating groups, in layout order:
# short id, long name, width, record column, output type.
PDD_HEAD = [
    _pdd("typcare", "Type of Care", 1, "typcare", "int"),
    _pdd("oshpd_id", "Facility Identification Number", 6, "oshpd_id"),
    _pdd("oshpd_id9", "Facility Identification Number Long", 9, "oshpd_id9"),
    _pdd("hplzip", "Hospital Zip Code", 5, "hplzip"),
    _pdd("hplcnty", "Hospital County", 2, "hplcnty"),
    _pdd("data_id", "Data Set Identification Number", 10, "data_id", "long"),
    _pdd("pat_id", "Patient Identification Number", 12, "pat_id", "long"),
    _pdd("bthdate", "Date of Birth", 8, "bthdate"),
    _pdd("dob_raw", "Date of Birth Raw", 8, "bthdate"),
    _pdd("agdyadm", "Age in Days at Admission", 8, "agdyadm", "int"),
    _pdd("agdydsch", "Age in Days at Discharge", 8, "agdydsch", "int"),
    _pdd("agyradm", "Age in Years at Admission", 8, "agyradm", "int"),
    _pdd("agyrdsch", "Age in Years at Discharge", 8, "agyrdsch", "int"),
    _pdd("agecatadm", "Age Range at Admission", 2, "agecatadm"),
    _pdd("agecatdsch", "Age Range at Discharge", 2, "agecatdsch"),
    _pdd("agecatdsch10", "Age in Years at Discharge 10", 2, "agecatdsch10"),
    _pdd("sex", "Sex", 1, "sex"),
    _pdd("ethncty", "Ethnicity", 2, "ethncty"),
    _pdd("race1", "Race", 2, "race1"),
    _pdd("race2", "Race 2", 2, None),
    _pdd("race3", "Race 3", 2, None),
    _pdd("race4", "Race 4", 2, None),
    _pdd("race5", "Race 5", 2, None),
    _pdd("race_aman", "Race American Indian", 1, None),
    _pdd("race_asian", "Race Asian", 1, None),
    _pdd("race_black", "Race Black", 1, None),
    _pdd("race_nhpi", "Race NHPI", 1, None),
    _pdd("race_white", "Race White", 1, None),
    _pdd("race_other", "Race Other", 1, None),
    _pdd("race_grp", "Normalized Ethnicity", 1, None),
    _pdd("admtdate", "Admission Date", 8, "admtdate"),
    _pdd("admtday", "Admission Day of the Week", 1, "admtday", "int"),
    _pdd("admtmth", "Admission Month", 2, "admtmth", "int"),
    _pdd("qtr_adm", "Admission Quarter", 1, "qtr_adm", "int"),
    _pdd("admtyr", "Admission Year", 4, "admtyr", "int"),
    _pdd("dschdate", "Discharge Date", 8, "dschdate"),
    _pdd("mth_dsch", "Discharge Month", 2, "mth_dsch", "int"),
    _pdd("qtr_dsch", "Discharge Quarter", 1, "qtr_dsch", "int"),
    _pdd("dsch_yr", "Discharge Year", 4, "dsch_yr", "int"),
    _pdd("counter", "Counter", 8, "counter", "long"),
    _pdd("los", "Length Of Stay", 8, "los", "int"),
    _pdd("los_adj", "Adjusted Length of Stay", 8, "los_adj", "int"),
    _pdd("srcpo_ns", "Point of Origin", 1, "srcpo_ns"),
    _pdd("srcroute_ns", "Route of Admission", 1, "srcroute_ns"),
    _pdd("admtype_ns", "Type of Admission", 1, "admtype_ns"),
    _pdd("MDC", "Major Diagnostic Category", 2, "mdc"),
    _pdd("MSDRG", "Medicare Severity-Diagnosis Related Group", 3, "msdrg"),
    _pdd("cat-code", "MS-DRG Category", 1, None),
    _pdd("sev-code", "MS-DRG Severity Code", 1, None),
    _pdd("grouper", "MS-DRG Grouper Version", 4, None),
    _pdd("diag_p", "Principal Diagnosis", 8, "diag_p"),
    _pdd("poa_p", "Present on Admission for Principal Diagnosis", 1, "poa_p"),
]

# The PDD layout's single fields after the repeating groups.
PDD_TAIL = [
    _pdd("ssn", "Social Security Number", 9, "ssn"),
    _pdd("rln", "Record Linkage Number", 9, "rln"),
    _pdd("disp", "Disposition of Patient", 2, "disp"),
    _pdd("charge", "Total Charges", 8, "charge", "long"),
    _pdd("charge_adj", "Total Charges Adjusted", 8, "charge", "long"),
    _pdd("abstrec", "Abstract Record Number", 12, "abstrec"),
    _pdd("dnr", "Prehospital Care & Resuscitation - DNR Order", 1, "dnr"),
    _pdd("pay_cat", "Payer Category", 2, "pay_cat"),
    _pdd("pay_type", "Type of Coverage", 1, "pay_type"),
    _pdd("pay_plan", "Plan Code Number", 4, "pay_plan"),
    _pdd("pls_abbr", "Preferred Language Spoken", 3, "pls_abbr"),
    _pdd("pls_wrtin", "Preferred Language Spoken Write In", 24, "pls_wrtin"),
    _pdd("patcnty", "Patient Address - County", 2, "patcnty"),
    _pdd("patzip", "Patient Address - Zip Code", 5, "patzip"),
]

PDD_FIELDS: list[Field] = (
    PDD_HEAD + diagnosis_fields(8, True) + procedure_fields(True) + morbidity_fields() + PDD_TAIL
)


def _ip(name: str, width: int, source: str | None, justify: str = LEFT,
        dtype: str = "string") -> Field:
    return Field(name, width, source, None, justify, dtype)


def _joined(array: str, part: str) -> str:
    """A whole code list as ';'-joined text, a null element written as empty text."""
    return f"array_join(transform({array}, e -> coalesce(e.{part}, '')), ';')"


# Inpatient layout fields before the diagnoses, in layout order: long name,
# width, record column (None: written blank), justification.
INPATIENT_HEAD = [
    _ip("Type of Care", 1, "typcare", dtype="int"),
    _ip("Facility Identification Number", 6, "oshpd_id"),
    _ip("Date of Birth", 8, "bthdate"),
    _ip("Sex", 1, "sex"),
    _ip("Ethnicity", 2, "ethncty"),
    _ip("Race", 10, "race1"),
    _ip("Not in Use 1", 5, None),
    _ip("Admission Date", 12, "admtdate_ip"),
    _ip("Point of Origin", 1, "srcpo_ns"),
    _ip("Route of Admission", 1, "srcroute_ns"),
    _ip("Type of Admission", 1, "admtype_ns"),
    _ip("Discharge Date", 12, "dschdate_ip"),
    _ip("Principal Diagnosis", 7, "diag_p"),
    _ip("Present on Admission for Principal Diagnosis", 1, "poa_p"),
]

# Inpatient layout fields after the procedures.
INPATIENT_TAIL = [
    _ip("External Causes of Morbidity and Present on Admission", 96, None),
    _ip("Patient SSN", 9, "ssn"),
    _ip("Disposition of Patient", 2, "disp"),
    _ip("Total Charges", 8, "charge", RIGHT, "long"),
    _ip("Abstract Record Number", 12, "abstrec"),
    _ip("Prehospital Care & Resuscitation - DNR Order", 2, "dnr"),
    _ip("Payer Category", 2, "pay_cat_ip"),
    _ip("Type of Coverage", 1, "pay_type"),
    _ip("Plan Code Number", 4, "pay_plan", RIGHT),
    _ip("Preferred Spoken Language", 24, "pls_wrtin"),
    _ip("Patient Address - Address Number and Street Name", 40, "street"),
    _ip("Patient Address - City", 30, "city"),
    _ip("Patient Address - State", 2, "state"),
    _ip("Patient Address - Zip Code", 5, "patzip"),
    _ip("Patient Address - Country Code", 2, "country_code"),
    _ip("Patient Address - Homeless Indicator", 1, None),
    _ip("Not in Use 2", 356, None),
]

INPATIENT_FIELDS: list[Field] = (
    INPATIENT_HEAD + diagnosis_fields(7, False) + procedure_fields(False) + INPATIENT_TAIL
)

# The verbose inpatient export adds the facility name and the four whole
# code lists at these places.
INPATIENT_VERBOSE_FIELDS: list[Field] = (
    INPATIENT_HEAD[:2] + [_ip("Facility Name", 0, "facility_name")] + INPATIENT_HEAD[2:]
    + diagnosis_fields(7, False)
    + [_ip("Diagnosis Codes", 250, _joined("all_diagnoses", "code")),
       _ip("Present on Admission", 100, _joined("all_diagnoses", "poa"))]
    + procedure_fields(False)
    + [_ip("Procedure Codes", 375, _joined("all_procedures", "code")),
       _ip("Procedure Dates", 375, _joined("all_procedures", "proc_date"))]
    + INPATIENT_TAIL
)

LINE_WIDTH = sum(f.width for f in INPATIENT_FIELDS)


def uses(fields: Sequence[Field], column: str) -> bool:
    """Whether any of the fields is filled from the record column."""
    return any(re.search(rf"\b{column}\b", f.source) for f in fields if f.source)


def conform(records: DataFrame, fields: list[Field], use_ids: bool = False,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Project records onto a layout: every field, in order, typed and named.

    Fields the records cannot fill come out as typed nulls (written empty).
    ``use_ids`` names columns by short id instead of long name.  ``keep``
    appends helper columns (for example a partition column) after the layout.
    """
    exprs = [f"{f.sql()} AS `{f.fieldid if use_ids and f.fieldid else f.name}`" for f in fields]
    return records.selectExpr(*exprs, *[f"`{k}`" for k in keep])


def fixed_width_lines(records: DataFrame, fields: list[Field], keep: tuple[str, ...] = ()) -> DataFrame:
    """One text column ``value``: every field cut or padded to its width.

    Nulls become spaces; long values keep their left end; right-justified
    fields are padded on the left.  No header, no delimiter.  ``keep``
    appends helper columns after ``value``.
    """
    parts = []
    for f in fields:
        pad = "lpad" if f.justify == RIGHT else "rpad"
        parts.append(f"{pad}(coalesce(CAST({f.sql()} AS STRING), ''), {f.width}, ' ')")
    return records.selectExpr(f"concat({', '.join(parts)}) AS value", *[f"`{k}`" for k in keep])
