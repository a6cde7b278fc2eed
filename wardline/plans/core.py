"""The core inpatient discharge list: demographics, payer, age, stay and charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.operators.encounters import INPATIENT, of_class
from wardline.operators.enrich import with_payer
from wardline.sources.tables import read_table


def discharge_list(patients: DataFrame, encounters: DataFrame, payers: DataFrame,
                   encounter_class: str = INPATIENT) -> DataFrame:
    """One row per encounter row of the class whose patient is known.

    Re-exported encounter rows each give a row (they are keyed by their
    ``src_order``).  Age is in completed years at the UTC admission date;
    stay is in calendar days and may be 0, negative or null.
    """
    enc = of_class(encounters, encounter_class).select(
        "src_order", "encounter_id", "patient_id", "payer_id", "start_ts", "stop_ts", "total_cost")
    pats = patients.select("patient_id", "birth_date", "sex", "race", "ethnicity")
    joined = with_payer(enc.join(pats, "patient_id"), payers)
    admit = dates.utc_date(F.col("start_ts"))
    return joined.select(
        "src_order",
        "encounter_id",
        "patient_id",
        "sex",
        codes.race_code(F.col("race")).alias("race1"),
        codes.ethnicity_code(F.col("ethnicity")).alias("ethncty"),
        "pay_cat",
        dates.completed_years(F.col("birth_date"), admit).alias("agyradm"),
        dates.days_between(admit, dates.utc_date(F.col("stop_ts"))).alias("los"),
        codes.charge_dollars(F.col("total_cost")).alias("charge"),
    )


def discharge_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient discharge list of the exports in ``source_dir``."""
    return discharge_list(
        read_table(spark, source_dir, "patients"),
        read_table(spark, source_dir, "encounters"),
        read_table(spark, source_dir, "payers"),
    )


# DuckDB statement computing the same list over views named after the tables.
DISCHARGE_LIST_SQL = """
WITH e AS (
  SELECT *, CAST(timezone('UTC', start_ts) AS DATE) AS a, CAST(timezone('UTC', stop_ts) AS DATE) AS d
  FROM encounters WHERE encounter_class = 'inpatient'
)
SELECT e.src_order, e.encounter_id, e.patient_id, p.sex,
  CASE p.race WHEN 'white' THEN 'R5' WHEN 'black' THEN 'R3' WHEN 'asian' THEN 'R2'
    WHEN 'native' THEN 'R1' WHEN 'hawaiian' THEN 'R4' WHEN 'other' THEN 'R9' ELSE '99' END AS race1,
  CASE p.ethnicity WHEN 'hispanic' THEN 'E1' WHEN 'nonhispanic' THEN 'E2' ELSE '99' END AS ethncty,
  CASE WHEN y.ownership = 'GOVERNMENT' THEN
         CASE WHEN lower(y.name) IN ('medicare', 'dual eligible') THEN '01' ELSE '02' END
       WHEN y.ownership = 'PRIVATE' THEN '03'
       WHEN y.ownership = 'NO_INSURANCE' THEN '08' ELSE '09' END AS pay_cat,
  CAST(CASE
    WHEN e.a >= p.birth_date THEN (year(e.a) - year(p.birth_date))
      - CASE WHEN p.birth_date + to_months(12 * (year(e.a) - year(p.birth_date))) > e.a THEN 1 ELSE 0 END
    WHEN e.a < p.birth_date THEN (year(e.a) - year(p.birth_date))
      + CASE WHEN p.birth_date + to_months(12 * (year(e.a) - year(p.birth_date))) < e.a THEN 1 ELSE 0 END
  END AS INTEGER) AS agyradm,
  CAST(date_diff('day', e.a, e.d) AS INTEGER) AS los,
  CASE WHEN TRY_CAST(split_part(e.total_cost, '.', 1) AS BIGINT) > 9999999 THEN 9999999
       ELSE TRY_CAST(split_part(e.total_cost, '.', 1) AS BIGINT) END AS charge
FROM e
JOIN patients p ON e.patient_id = p.patient_id
LEFT JOIN payers y ON e.payer_id = y.payer_id
"""
