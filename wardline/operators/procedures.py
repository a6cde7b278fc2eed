"""Procedures of the selected encounters: dating, recoding, lists and DRG."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.functions.draws import weighted_choice
from wardline.operators.lists import first_n_lists, whole_lists

# Principal procedure plus 24 further procedure slots.
PROCEDURE_SLOTS = 25


def admissions(encounters: DataFrame) -> DataFrame:
    """Admission date per encounter id, from its row with the lowest ``src_order``."""
    first_start = F.min_by(F.col("start_ts"), F.col("src_order"))
    return encounters.filter(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        dates.utc_date(first_start).alias("admit_date"))


def dated_procedures(procedures: DataFrame, admitted: DataFrame) -> DataFrame:
    """Procedures of the admitted encounters with their date text and day number.

    The inner join restricts the (large) procedures export to the selected
    encounters before any grouping.
    """
    joined = procedures.join(admitted, "encounter_id")
    proc_date = dates.utc_date(F.col("start_ts"))
    return joined.select(
        F.col("src_order").alias("proc_order"),
        "encounter_id",
        "code",
        F.date_format(proc_date, dates.YYYYMMDD).alias("proc_date"),
        dates.days_between(F.col("admit_date"), proc_date).alias("proc_days"),
    )


def recode_devices(code: Column, seed: int, *keys: Column) -> Column:
    """Recode contraceptive-device concepts to ICD-10-PCS codes by weighted draws."""
    expr = None
    for concept, choices in codes.DEVICE_RECODES.items():
        drawn = weighted_choice(choices, seed, f"device:{concept}", *keys, scale=1)
        expr = F.when(code == concept, drawn) if expr is None else expr.when(code == concept, drawn)
    return expr.otherwise(code)


def procedure_slot_lists(dated: DataFrame, code: Column | None = None) -> DataFrame:
    """encounter_id -> first 25 procedures (code, date, days) in export order."""
    fields = [(code if code is not None else F.col("code")).alias("code"),
              F.col("proc_date"), F.col("proc_days")]
    return first_n_lists(dated, ["encounter_id"], "proc_order", fields, PROCEDURE_SLOTS, "procedures")


def procedure_whole_lists(dated: DataFrame) -> DataFrame:
    """encounter_id -> every procedure (code, date, days) in export order, repeats kept."""
    fields = [F.col("code"), F.col("proc_date"), F.col("proc_days")]
    return whole_lists(dated, ["encounter_id"], "proc_order", fields, "procedures")


def delivery_drgs(procedures: DataFrame) -> DataFrame:
    """encounter_id -> MS-DRG and MDC from the whole (uncapped) procedure list."""
    flags = {concept: F.max((F.col("code") == concept).cast("int")) for concept, _ in codes.DELIVERY_DRGS}
    per_encounter = procedures.groupBy("encounter_id").agg(
        *[flag.alias(f"_has_{concept}") for concept, flag in flags.items()])
    drg = codes.delivery_drg({c: F.col(f"_has_{c}") == 1 for c in flags})
    return per_encounter.select(
        "encounter_id", drg.alias("msdrg"),
        F.when(drg.isNotNull(), F.lit(codes.DELIVERY_MDC)).alias("mdc"))
